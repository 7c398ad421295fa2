"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight.sources.files import HadoopFileSystem

COPIES_PER_TASK = 100_000
SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples. It is sent as Arrow, so it has a known size and needs no Python worker."""
    struct = to_struct_type(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(tables: Mapping[str, DataFrame], *columns: str | Column) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its source ``table_name``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )


def repeat_rows(
    df: DataFrame, times: Column, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``times`` times. Large repeat counts are split across tasks to avoid skew."""
    chunks = df.withColumn("_times", times).where("_times > 0")
    chunks = chunks.selectExpr(
        "*", f"explode(sequence(0L, _times - 1, {per_task}L)) AS _made"
    )
    copies = chunks.repartition(*chunks.columns).selectExpr(
        "*", f"explode(sequence(1L, least(_times - _made, {per_task}L))) AS _copy"
    )
    return copies.select(*df.columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work. Larger inputs are unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [unquote(uri) for uri in df.inputFiles()]
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(HadoopFileSystem(spark, file).size(file) for file in files)
    return (
        df.repartition(cores, *partition_cols)
        if total_bytes < cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )
