"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import pairs
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.graph import shortest_path_lengths
from ledgerlight.plans import identity, money
from ledgerlight.plans.ingest.records import read_ingest_batch
from ledgerlight.plans.money.amendments import (
    get_current_rows,
    get_current_rows_by_filer,
)
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.scratch import ScratchDirectory
from tests.helpers import to_multiset, get_executed_plan


@pytest.fixture
def hot_rows(spark, configure):
    """Return skewed detail rows, a third of them in one filing, with broadcasts off and a low skew threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.ledgerlight.broadcastBytes": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    return spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 5000, 7)) AS filing_id",
        "nullif(id % 3, 2) AS amend_id",
        "sha1(string(id)) AS text",
    )


@pytest.fixture
def pinned_joins(monkeypatch):
    """Record the join strategies used by DataFrames materialized with `ScratchDirectory.pin` during a test."""
    strategies = set()
    original_pin = ScratchDirectory.pin

    def record_and_pin(scratch, df):
        strategies.update(re.findall(r"\w+Join", get_executed_plan(df)))
        return original_pin(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "pin", record_and_pin)
    return strategies


def test_get_current_rows_uses_skew_join(hot_rows):
    assert "skew=true" in get_executed_plan(
        get_current_rows(hot_rows).groupBy("filing_id", "amend_id").agg(F.max("text"))
    )


def test_get_current_rows_by_filer_uses_skew_join(spark, hot_rows):
    filings_df = spark.range(5000).selectExpr(
        "id AS filing_id", "string(id % 99) AS filer_id"
    )
    by_filer_df = get_current_rows_by_filer(hot_rows, filings_df)
    assert "skew=true" in get_executed_plan(
        by_filer_df.groupBy("filing_id", "amend_id").agg(F.max("text"))
    )


def test_shortest_path_lengths_does_not_broadcast_edges_or_visited_nodes(
    spark, pinned_joins
):
    tree_edges = [(n // 2, n) for n in range(2, 16)]
    edges_df = create_literal_df(
        spark, [*tree_edges, (1, 2), (15, 1), (None, 99)], "src int, dst int"
    )
    distances_df = shortest_path_lengths(
        edges_df, create_literal_df(spark, [(1,)], "source int")
    )
    assert to_multiset(distances_df) == to_multiset(
        (1, n, n.bit_length() - 1) for n in range(1, 16)
    )
    assert pinned_joins == {"SortMergeJoin"}


def test_money_flow_reach_does_not_broadcast_without_size_check(
    spark, configure, given, pinned_joins
):
    configure({"spark.ledgerlight.broadcastBytes": -1})
    data_dir = given(
        filer_filings=("filer_id filing_id", [("a", 1), ("b", 2), ("c", 3)]),
        rcpt=("filing_id cmte_id amount", [(2, "a", 1), (3, "b", 1)]),
    )
    assert to_multiset(money.money_flow_reach(spark, data_dir)) == to_multiset(
        [("a", "b", 1), ("a", "c", 2), ("b", "c", 1)]
    )
    assert pinned_joins == {"SortMergeJoin"}


def test_shared_contributors_joins_on_numeric_keys_instead_of_names(spark, small_dir):
    plan = get_executed_plan(money.shared_contributors(spark, small_dir))
    assert "item:bigint" in plan and "item:string" not in plan


def test_overlap_join_looks_up_only_items_that_can_affect_the_result(
    spark, monkeypatch
):
    left_df_by_keys = {}
    original_join = pairs.lookup_join

    def record_and_join(df, lookup, keys, how="inner"):
        left_df_by_keys[tuple(keys)] = df
        return original_join(df, lookup, keys, how)

    monkeypatch.setattr(pairs, "lookup_join", record_and_join)
    # Sets 1 and 2 defer the same items, 3 and 4 cannot reach an overlap of three, and 6 contains the q that 5 defers.
    sets = {1: "ayz", 2: "ayz", 3: "bvz", 4: "bwy", 5: "cqz", 6: "cqyz", 7: "vw"}
    members_df = create_literal_df(
        spark, [(n, item) for n in sets for item in sets[n]], "set_id int, item string"
    )
    assert to_multiset(pairs.overlap_join(members_df, 3)) == to_multiset(
        [(1, 2, 3), (5, 6, 3)]
    )
    assert to_multiset(
        left_df_by_keys["set_id", "item"].where("item IS NOT NULL").select("set_id")
    ) == to_multiset([(6,)])


@pytest.mark.parametrize(
    "job",
    [identity.latest_filer_names, money.top_contributors, money.top_filings_by_amount],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, small_dir))
    )


def test_filing_amount_totals_prunes_columns_and_avoids_joins(spark, small_dir):
    plan = get_executed_plan(money.filing_amount_totals(spark, small_dir))
    assert "struct<filing_id:bigint,amend_id:int,amount:decimal(12,2)>" in plan
    assert "Join" not in plan and plan.count("Exchange") == 2


def test_record_validation_runs_in_jvm_with_snapshot_filter_pushdown(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    batch = read_ingest_batch(
        spark, small_dir, read_catalog(spark, small_dir), "data_20221126"
    )
    plan = get_executed_plan(batch.loadable().select("line_no"))
    assert "StringStartsWith(filename,data/data_20221126/)" in plan
    assert plan.count("regexp_instr") == 1 and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan
    )
