"""Skew-safe top-N, row numbering and running totals that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import pin

SortOrder = Sequence[str | Column]

BLOCK_ROWS = 65_536
SURROGATE_KEY_BLOCKS = 1024


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1.

    Spark also applies a row number limit of up to 1,000 before the shuffle (``WindowGroupLimit``
    in the plan), so a hot key shuffles only ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"`{output_col}` <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key. ``block`` must be non-decreasing in ``order``."""
    joined = _add_block_prefix_totals(df, keys, block, order, value, F.sum)
    return joined.select(
        *df.columns, F.expr("_local + coalesce(_carried, 0)").alias(output_col)
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per key. ``block`` must be non-decreasing in ``order``."""
    joined = _add_block_prefix_totals(df, keys, block, order, value, F.max)
    return joined.select(
        *df.columns, F.greatest("_local", "_carried").alias(output_col)
    )


def _add_block_prefix_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: SortOrder,
    value: Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add the running aggregate within each block (``_local``) and the aggregate of all earlier blocks (``_carried``).

    The row-level window is partitioned by block; the window across blocks processes one row per block.
    """
    block_keys = [*keys, "_block"]
    blocked = df.withColumn("_block", block)
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocked.groupBy(*block_keys).agg(agg_func(value).alias("_total"))
    prefix_totals = block_totals.select(
        *block_keys, agg_func("_total").over(prefix_window).alias("_carried")
    )
    local_totals = blocked.withColumn("_local", agg_func(value).over(block_window))
    return lookup_join(
        local_totals, prefix_totals, block_keys, "left", nulls_match=True
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, offset: int, output_col: str
) -> DataFrame:
    """Assign consecutive ids from ``offset + 1`` in a deterministic but arbitrary order. ``key`` must be unique."""
    block = F.pmod(F.xxhash64(key), F.lit(SURROGATE_KEY_BLOCKS))
    numbered = running_sum(df, [], block, [key], F.lit(1), output_col)
    return numbered.select((F.col(output_col) + offset).alias(output_col), *df.columns)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Number the rows of each key from 1 in the given ``order``, or globally if ``keys`` is empty.

    Range partitioning splits a hot key, or a run of tied rows, into evenly sized slices. Each slice
    numbers its own rows and offsets them by the sizes of the preceding slices. ``keep_cols`` lists
    the columns to return, including the keys, when some columns are only needed for sorting.
    """
    keep_cols = keep_cols or df.columns
    slice_keys = [*keys, "_slice"]
    # Range bounds are sampled, so checkpoint the slices before reading them twice.
    partitioned = pin(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .select(
            *keep_cols,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    slice_stats = partitioned.groupBy(*slice_keys).agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last_place")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_stats.select(
        *slice_keys, (last_row_number - F.col("_last_place")).alias("_shift")
    )
    return lookup_join(
        partitioned, offsets, slice_keys, "left", nulls_match=True
    ).select(*keep_cols, F.expr("_place + _shift").alias(output_col))


def apply_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    max_offset: int,
    steps: Sequence[Callable[[WindowSpec], dict[str, Column]]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` rows back or ahead in a key's positive ``row_number_col``.

    The window is partitioned by blocks of rows instead of whole keys. Rows near a block boundary are
    replicated to the adjacent block, and the copies are dropped afterwards. Each function in ``steps``
    builds columns from the window and may reference columns added by earlier steps.
    """
    blocks_sql = f"sequence(greatest(`{row_number_col}` - {max_offset}, 0) div {block_rows}, (`{row_number_col}` + {max_offset}) div {block_rows})"
    window = Window.partitionBy(*keys, "_near").orderBy(row_number_col)
    df = df.selectExpr("*", f"explode({blocks_sql}) AS _near")
    for step in steps:
        df = df.withColumns(step(window))
    return df.where(f"_near = `{row_number_col}` div {block_rows}").drop("_near")
