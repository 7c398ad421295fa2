"""Joins for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgerlight.operators.frames import union_all
from ledgerlight.sources.scratch import ScratchDirectory

BROADCAST_THRESHOLD_KEY = "spark.ledgerlight.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD = 64 * 1024 * 1024
WORD_SIZE_BYTES = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
    come directly from a shuffle and nothing downstream relies on the join's partitioning. A plain
    join to an aggregate on the same key violates the first condition and a subsequent ``groupBy`` the
    second, so the hot key silently stays in one task. Null-safe keys are partitioned differently from
    plain ones, so this join gets its own shuffles and can be split. Small lookups are still
    broadcast if they pass Spark's size check.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        lookup = lookup.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return them with whether their measured size is within the broadcast threshold."""
    spark = rows.sparkSession
    row_size_sql = " + ".join(
        [f"{4 * WORD_SIZE_BYTES}L", *map(_field_size_sql, rows.schema.fields)]
    )
    materialized, size_bytes = ScratchDirectory(spark).pin_measured(
        rows, F.expr(f"coalesce(sum({row_size_sql}), 0)")
    )
    return materialized, size_bytes <= int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD))
    )


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and hint a broadcast join if it is small, otherwise a sort-merge join.

    Use this where Spark's size estimate is unreliable, such as after a join or a selective filter. Without
    an accurate size, the large side is shuffled unnecessarily or, worse, gets broadcast.
    """
    materialized, is_small = materialize_and_check_size(lookup)
    return materialized.hint("broadcast" if is_small else "merge")


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the in-memory size of a field's value in bytes."""
    name = f"`{field.name}`"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{WORD_SIZE_BYTES} + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StringType
    ):
        return f"{WORD_SIZE_BYTES} + coalesce({WORD_SIZE_BYTES} * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"{WORD_SIZE_BYTES} + coalesce({WORD_SIZE_BYTES // 2} * array_size({name}), 0)"
    if isinstance(field.dataType, (MapType, StructType)):
        return f"{WORD_SIZE_BYTES} + coalesce(2 * octet_length(string({name})), 0)"
    return str(WORD_SIZE_BYTES)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each row of ``df`` its key's latest non-null ``value_col`` in ``history`` on or before its date.

    Both inputs must have at most one row per key and date. The number of dates then bounds the window
    partition even for a hot key, and no row is ever joined to its key's full history.
    """
    timeline = union_all(
        [
            df.withColumn("_asked", F.lit(True)),
            history.select(*keys, date_col, value_col),
        ]
    )
    return (
        timeline.withColumn(value_col, _last_non_null(value_col, keys, F.asc(date_col)))
        .where("_asked")
        .drop("_asked")
    )


def nearest_day_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_days: int,
    output_col: str,
) -> DataFrame:
    """Add to each row of ``df`` its key's nearest event date within ``max_days``. Ties go to the earlier date.

    As in ``as_of_join``, both inputs must have at most one row per key and date.
    """
    timeline = union_all(
        [
            df.withColumn("_asked", F.lit(True)),
            events.select(*keys, date_col, F.col(date_col).alias("_event")),
        ]
    )
    nearest_sql = f"CASE WHEN _since <= least(_until, {max_days}) THEN _before WHEN _until <= {max_days} THEN _after END"
    return (
        timeline.withColumn("_before", _last_non_null("_event", keys, F.asc(date_col)))
        .withColumn("_after", _last_non_null("_event", keys, F.desc(date_col)))
        .where("_asked")
        .withColumns(
            {
                "_since": F.datediff(date_col, "_before"),
                "_until": F.datediff("_after", date_col),
            }
        )
        .select(*df.columns, F.expr(nearest_sql).alias(output_col))
    )


def _last_non_null(value_col: str, keys: Sequence[str], sort_order: Column) -> Column:
    """Forward-fill ``value_col`` in ``sort_order``. On the same date, lookup rows sort before ``_asked`` rows."""
    window = Window.partitionBy(*keys).orderBy(sort_order, F.asc_nulls_first("_asked"))
    return F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
