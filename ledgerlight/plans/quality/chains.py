"""Parent-child hierarchy resolution for sub-payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.graph import find_roots
from ledgerlight.plans.money.amendments import get_current_rows
from ledgerlight.sources.tables import TableReader


def resolve_payment_chains(payments: DataFrame) -> DataFrame:
    """Resolve the root of each current transaction that has a parent.

    If a transaction references multiple parents, the minimum parent ID is used.
    """
    transactions = (
        get_current_rows(payments)
        .where("tran_id IS NOT NULL")
        .groupBy("filing_id", F.col("tran_id").alias("node"))
        .agg(F.min("bakref_tid").alias("parent"))
    )
    return find_roots(transactions, ["filing_id"]).selectExpr(
        "filing_id",
        "node AS tran_id",
        "outcome",
        "root AS root_tran_id",
        "int(depth) AS depth",
    )


def expense_parent_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sub-payment to its root payment, and flag broken or circular parent references."""
    return resolve_payment_chains(TableReader(spark, data_dir)["expn"])
