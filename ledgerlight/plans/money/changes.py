"""Detect changes in each filing's amounts between daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import TOTAL_TYPE, sum_or_zero
from ledgerlight.functions.paths import extract_snapshot, get_target_table
from ledgerlight.operators.frames import union_all
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.records import Delivery
from ledgerlight.plans.money.amendments import VERSION_KEY, sum_current_versions
from ledgerlight.plans.money.amounts import unpivot_record_amounts
from ledgerlight.plans.money.columns import MONEY_COLUMNS
from ledgerlight.sources.scratch import scratch_scope

STATES, CHANGES = "money_states", "money_changes"
FILING_KEY = ["table_name", "filing_id"]
CHANGES_SCHEMA = f"""snapshot string, table_name string, filing_id bigint, change string,
    old_amend_id int, new_amend_id int, old_lines bigint, new_lines bigint,
    old_total {TOTAL_TYPE}, new_total {TOTAL_TYPE}, delta {TOTAL_TYPE}"""
CHANGE_TYPE_SQL = """CASE
    WHEN old.lines IS NULL THEN 'new'
    WHEN new.lines IS NULL THEN 'withdrawn'
    WHEN coalesce(new.amend_id, 0) > coalesce(old.amend_id, 0) THEN 'amended'
    WHEN coalesce(new.amend_id, 0) < coalesce(old.amend_id, 0) THEN 'reverted'
    ELSE 'edited'
END"""


def compute_filing_states(records: DataFrame) -> DataFrame:
    """Compute a ``state`` per snapshot, table and filing: the latest ``amend_id``, current line count and total."""
    amounts = unpivot_record_amounts(
        records,
        filename="filename",
        table_name="target",
        per_line="size(money_columns)",
    )
    version_totals = (
        amounts.where("filing_id IS NOT NULL")
        .groupBy(
            extract_snapshot("filename").alias("snapshot"), "table_name", *VERSION_KEY
        )
        .agg(
            F.expr("count(*) div max(per_line) AS lines"),
            sum_or_zero("amount").alias("total"),
        )
    )
    total = sum_current_versions("total").cast(TOTAL_TYPE).alias("total")
    state = F.struct(
        F.max("amend_id").alias("amend_id"),
        sum_current_versions("lines").alias("lines"),
        total,
    )
    return version_totals.groupBy("snapshot", *FILING_KEY).agg(state.alias("state"))


def diff_filing_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the filings whose ``state`` differs between two snapshots, with both states and the ``change`` type."""
    old = old.selectExpr(*FILING_KEY, "state AS old")
    new = new.selectExpr(*FILING_KEY, "state AS new")
    return (
        old.join(new, FILING_KEY, "full")
        .where("NOT old <=> new")
        .selectExpr(
            *FILING_KEY,
            f"{CHANGE_TYPE_SQL} AS change",
            "old.amend_id AS old_amend_id",
            "new.amend_id AS new_amend_id",
            *(
                f"coalesce({side}.{name}, 0) AS {side}_{name}"
                for name in ("lines", "total")
                for side in ("old", "new")
            ),
            f"cast(new_total - old_total AS {TOTAL_TYPE}) AS delta",
        )
    )


def _store_missing_states(loader: SnapshotLoader, snapshots: Sequence[str]) -> None:
    """Compute and write, in a single pass, the filing states for any ``snapshots`` missing from the warehouse."""
    stored_snapshots = loader.store.note(STATES, "snapshots", [])
    if missing_snapshots := sorted(set(snapshots) - set(stored_snapshots)):
        data_files = loader.landing.data_files(*missing_snapshots).where(
            get_target_table("filename").isin(*MONEY_COLUMNS)
        )
        states = compute_filing_states(
            Delivery.landed(data_files, loader.catalog).loadable()
        )
        staged = loader.store.write_parts(
            STATES, states, F.col("snapshot"), sort_by=FILING_KEY
        )
        loader.store.publish_parts(
            staged, snapshots=[*stored_snapshots, *missing_snapshots]
        )


def daily_money_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Report the filings that each snapshot adds, amends, reverts, edits or withdraws, with the change in amount.

    Compares the given snapshot, or each unprocessed one, with its predecessor. Only a snapshot's aggregates are
    persisted, so it is read once and its files are not needed by later runs. Returns the full change history.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    store = loader.store
    landed_snapshots = loader.landing.snapshots_after(
        loader.store.note(CHANGES, "complete_up_to", "")
    )
    pending_snapshots = set(
        [loader.landing.resolve(snapshot)] if snapshot else landed_snapshots
    ) - set(store.note(CHANGES, "days", []))
    all_snapshots = sorted(
        {*landed_snapshots, *pending_snapshots, *store.note(STATES, "snapshots", [])}
    )
    snapshot_pairs = [
        pair for pair in pairwise(all_snapshots) if pair[1] in pending_snapshots
    ]
    with scratch_scope(spark):
        _store_missing_states(
            loader, [*pending_snapshots, *(previous for previous, _ in snapshot_pairs)]
        )
    if snapshot_pairs:
        changes = union_all(
            diff_filing_states(*(store.read(STATES, [day]) for day in pair)).select(
                F.lit(pair[1]).alias("snapshot"), "*"
            )
            for pair in snapshot_pairs
        )
        processed_days = [
            *store.note(CHANGES, "days", []),
            *(current for _, current in snapshot_pairs),
        ]
        contiguous_days = list(
            takewhile(processed_days.__contains__, all_snapshots[1:])
        )
        staged = store.write_parts(
            CHANGES, changes, F.col("snapshot"), sort_by=FILING_KEY
        )
        store.publish_parts(
            staged, days=processed_days, complete_up_to=max(contiguous_days, default="")
        )
    return store.read_or_empty(CHANGES, CHANGES_SCHEMA)
