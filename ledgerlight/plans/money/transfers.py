"""Transfers between filers and analysis of the resulting transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import sum_or_zero
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.graph import shortest_path_lengths, page_rank
from ledgerlight.operators.joins import lookup_join, nearest_day_join
from ledgerlight.plans.money.amendments import get_current_rows_by_filer
from ledgerlight.session import run_concurrently
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

TRANSFER_KEY = ["payer_id", "payee_id", "amount"]


def aggregate_filer_transfers(receipts: DataFrame, filings: DataFrame) -> DataFrame:
    """Aggregate the receipts that filers report from other filers, by payer and payee."""
    transfer_totals = (
        get_current_rows_by_filer(receipts, filings)
        .where("trim(cmte_id) != filer_id")
        .groupBy(
            F.trim("cmte_id").alias("payer_id"), F.col("filer_id").alias("payee_id")
        )
        .agg(
            F.count("*").alias("payments"),
            sum_or_zero("amount").alias("total"),
            F.min("rcpt_date").alias("first_date"),
            F.max("rcpt_date").alias("last_date"),
        )
    )
    # Use a sort-merge join: the totals are cheap to shuffle, and a broadcast would collect every filer on the driver.
    filer_ids = filings.selectExpr("filer_id AS payer_id").distinct().hint("merge")
    return lookup_join(transfer_totals, filer_ids, ["payer_id"], "semi")


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Materialize the transfers with a positive total as ``(src, dst, weight)`` edges."""
    return pin(
        transfers.where("total > 0").selectExpr(
            "payer_id AS src", "payee_id AS dst", "total AS weight"
        )
    )


def match_transfers(
    payments: DataFrame, receipts: DataFrame, filings: DataFrame, max_days: int
) -> DataFrame:
    """Match each payment to a committee with that committee's nearest-dated receipt for the same payer and amount."""

    def extract_transfers(
        df: DataFrame, filer_alias: str, counterparty_alias: str, date_col: str
    ) -> DataFrame:
        return (
            get_current_rows_by_filer(df, filings)
            .where(
                f"trim(cmte_id) != '' AND amount IS NOT NULL AND {date_col} IS NOT NULL"
            )
            .selectExpr(
                f"filer_id AS {filer_alias}",
                f"trim(cmte_id) AS {counterparty_alias}",
                "amount",
                f"{date_col} AS day",
            )
            .distinct()
        )

    outgoing, incoming = run_concurrently(
        filings.sparkSession,
        lambda: extract_transfers(payments, "payer_id", "payee_id", "expn_date"),
        lambda: extract_transfers(receipts, "payee_id", "payer_id", "rcpt_date"),
    )
    return nearest_day_join(
        outgoing, incoming, TRANSFER_KEY, "day", max_days, "rcpt_date"
    ).selectExpr(
        "payer_id",
        "payee_id",
        "day AS expn_date",
        "amount",
        "rcpt_date",
        "rcpt_date IS NOT NULL AS matched",
    )


def find_reachable_from_top_payers(edges: DataFrame, num_sources: int) -> DataFrame:
    payer_totals = edges.groupBy(F.col("src").alias("source")).agg(
        F.sum("weight").alias("paid")
    )
    path_lengths = shortest_path_lengths(
        edges, payer_totals.orderBy(F.desc("paid"), "source").limit(num_sources)
    )
    return path_lengths.where("hops > 0").selectExpr(
        "source AS source_id", "node AS filer_id", "hops"
    )


def compute_flow_scores(
    edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    node_metrics = union_all(
        [
            page_rank(edges, num_iterations, damping),
            edges.selectExpr("dst AS node", "weight AS received"),
            edges.selectExpr("src AS node", "weight AS paid"),
        ]
    )
    return node_metrics.groupBy(F.col("node").alias("filer_id")).agg(
        F.max("score").alias("score"),
        sum_or_zero("received").alias("received"),
        sum_or_zero("paid").alias("paid"),
    )


def committee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of transfers that filers report receiving from other filers."""
    return aggregate_filer_transfers(
        *TableReader(spark, data_dir).read("rcpt", "filer_filings")
    )


def transfer_matching(
    spark: SparkSession, data_dir: str, *, max_days: int = 30
) -> DataFrame:
    """Reconcile each payment between filers against the receipts reported by the payee."""
    return match_transfers(
        *TableReader(spark, data_dir).read("expn", "rcpt", "filer_filings"), max_days
    )


def money_flow_reach(
    spark: SparkSession, data_dir: str, *, sources: int = 10
) -> DataFrame:
    """Find the filers reachable from the top-paying committees in the transfer graph."""
    return find_reachable_from_top_payers(
        build_transfer_edges(committee_transfers(spark, data_dir)), sources
    )


def committee_flow_rank(
    spark: SparkSession, data_dir: str, *, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score filers by direct and indirect incoming transfers, using weighted PageRank."""
    return compute_flow_scores(
        build_transfer_edges(committee_transfers(spark, data_dir)), passes, damping
    )
