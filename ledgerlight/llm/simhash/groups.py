"""Group near-duplicate documents by SimHash fingerprint and deduplicate the corpus to one document per group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.simhash.fingerprints import compute_fingerprints
from ledgerlight.llm.simhash.variants import REGION_CAPACITY, find_spanning_edges
from ledgerlight.llm.support.batches import annotate
from ledgerlight.llm.support.rows import (
    ROW_IDENTITY_COLUMNS,
    row_identity,
    replicate_rows,
)
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.graph import connected_components
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import pin

SHINGLE_WIDTH = 3
MAX_HAMMING_DISTANCE = 3


def add_fingerprints(docs: DataFrame, width: int = SHINGLE_WIDTH) -> DataFrame:
    """Add or replace the 64-bit ``fingerprint`` column, computed from each row's full ``text``."""
    if width < 1:
        raise ValueError("A shingle needs a word or more.")

    def compute_columns(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"fingerprint": compute_fingerprints(texts, width)}

    return annotate(docs, "text", compute_columns, "fingerprint long")


def to_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def from_hex(hex_string: Column) -> Column:
    """Parse the output of ``to_hex``. Nulls are preserved; malformed input raises, as it would cause false matches."""
    parse_error = F.raise_error(
        F.concat(F.lit("Not a fingerprint of 16 hex digits: "), hex_string)
    )
    return F.when(~hex_string.rlike(r"^\p{XDigit}{16}\z"), parse_error).otherwise(
        F.conv(hex_string, 16, -10).cast("long")
    )


def simhash_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    seen: DataFrame | None = None,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return the identity columns, ``fingerprint``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Two rows match if their fingerprints differ in at most ``max_distance`` bits, and no match is missed.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` flags one row with that id.

    ``seen`` holds the ``doc_id`` and ``fingerprint`` of documents from earlier runs with the same ``width``; their
    texts are not needed. They affect matching and ``component_id`` as if they were in ``docs``, but are not returned,
    and no row is flagged ``is_first`` in a group that contains one. Rows of ``seen`` with a null fingerprint are ignored.

    A null text or a text with no words has fingerprint 0 and is matched normally. Texts are never truncated, and a
    tied fingerprint bit is 0. Duplicate rows match each other. A row with a null id is matched too, but
    ``component_id`` is null only if every id in the group is null. Columns other than ``doc_id`` and ``text`` only
    break ties for ``is_first``. Empty input returns no rows.
    """
    fingerprinted = add_fingerprints(
        docs.select(*row_identity(docs), "text"), width
    ).drop("text")
    current_rows = pin(
        fingerprinted.withColumn("serial", F.monotonically_increasing_id())
    )
    all_rows = current_rows
    if seen is not None:
        seen_rows = seen.where("fingerprint IS NOT NULL").select(
            F.col("doc_id").cast("long"), "fingerprint"
        )
        all_rows = union_all([current_rows, seen_rows])

    # Deduplicate fingerprints so that each is searched only once.
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), *ROW_IDENTITY_COLUMNS, "serial"
    )
    aggregates = (
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        F.expr("bool_and(serial IS NOT NULL) AS is_new"),
    )
    distinct = pin(all_rows.groupBy("fingerprint").agg(*aggregates))
    components = connected_components(
        find_spanning_edges(distinct, max_distance, capacity)
    ).toDF("fingerprint", "component")

    duplicates = distinct.join(components, "fingerprint", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader"), F.bool_and("is_new").alias("all_new")
    )
    groups = lookup_join(duplicates, representatives, ["component"]).selectExpr(
        "fingerprint", "leader.doc_id AS first_id", "leader.serial AS first", "all_new"
    )
    return lookup_join(current_rows, groups, ["fingerprint"], "left").selectExpr(
        *ROW_IDENTITY_COLUMNS,
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(all_new AND first = serial, true) AS is_first",
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row of each ``simhash_groups`` group that has no document in ``seen``, with all its columns.

    All texts with no words fall into the same group.
    """
    return replicate_rows(
        docs, simhash_groups(docs, width, max_distance, seen=seen), F.col("is_first")
    )
