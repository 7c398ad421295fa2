"""Requested ids, given either as a short list or as a DataFrame of any size.

A list becomes a filter that can be pushed down to Parquet statistics and Bloom filters. A DataFrame is semi-joined,
and only the bucket numbers are collected to the driver. Id types vary by table, so each table supplies a
``convert_id`` function that converts requested ids to its own representation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.warehouse import hash_bucket

IdConverter = Callable[[Column], Column]


def make_id_converter(field: StructField) -> IdConverter:
    """Return a function that casts ids to the field's type. Ids that fail the cast become null and match nothing."""
    return lambda value: value.try_cast(field.dataType)


class IdList:
    def __init__(self, spark: SparkSession, values: Sequence):
        self._spark, self._values = spark, values

    def buckets(self, convert_id: IdConverter, num_buckets: int) -> set[int]:
        ids_df = create_literal_df(
            self._spark, zip(map(str, self._values)), "id string"
        )
        return {
            row[0]
            for row in ids_df.select(
                hash_bucket([convert_id(F.col("id"))], num_buckets)
            ).collect()
        }

    def matching(
        self, df: DataFrame, column: str, convert_id: IdConverter
    ) -> DataFrame:
        return df.where(
            F.col(column).isin([convert_id(F.lit(value)) for value in self._values])
        )


class IdTable:
    def __init__(self, values: DataFrame):
        """``values`` must have a single column. Nulls and duplicates are ignored."""
        self._values = with_join_hint(
            values.toDF("id").selectExpr("string(id) AS id").dropna().distinct()
        )

    def buckets(self, convert_id: IdConverter, num_buckets: int) -> set[int]:
        return {
            row[0]
            for row in self._values.select(
                hash_bucket([convert_id(F.col("id"))], num_buckets)
            )
            .distinct()
            .collect()
        }

    def matching(
        self, df: DataFrame, column: str, convert_id: IdConverter
    ) -> DataFrame:
        return lookup_join(
            df,
            self._values.select(convert_id(F.col("id")).alias(column)),
            [column],
            "semi",
        )


IdRequest = IdList | IdTable


def build_id_request(spark: SparkSession, ids: Sequence | DataFrame) -> IdRequest:
    return IdTable(ids) if isinstance(ids, DataFrame) else IdList(spark, ids)
