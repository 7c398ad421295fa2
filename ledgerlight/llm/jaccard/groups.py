"""Group near-duplicate documents and deduplicate a corpus to one document per group."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.jaccard.islands import (
    find_candidate_components,
    build_prefix_index,
    summarise_shingle_sets,
)
from ledgerlight.llm.jaccard.metric_join import REGION_CAPACITY, MetricJoin
from ledgerlight.llm.jaccard.shingles import ShingleSets
from ledgerlight.llm.support.batches import annotate, to_valid_utf8
from ledgerlight.llm.support.rows import (
    ROW_IDENTITY_COLUMNS,
    row_identity,
    replicate_rows,
)
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.shipping import ship_library

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8


def drop_near_duplicates(
    docs_df: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the first row of each ``jaccard_join`` group, with all its columns. Rows without words are always kept."""
    return replicate_rows(
        docs_df,
        jaccard_join(docs_df, width, threshold, count_links=False),
        F.col("is_first"),
    )


def jaccard_join(
    docs_df: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    count_links: bool = True,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return each row's identity columns, ``n_shingles``, ``component_id``, ``is_first`` and ``n_links``.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two rows match if their Jaccard similarity is at least ``threshold``, with no false
    negatives. Shingles are compared by 64-bit hash. ``component_id`` is the minimum ``doc_id`` in the row's
    connected component, ``is_first`` marks one row with that id, and ``n_links`` counts the other rows that the
    row matches. ``count_links=False`` omits that column, which makes very large groups much cheaper to process.

    A null text, or one without words, has an empty set and matches nothing. Duplicate rows match each other.
    Rows with a null id are included, but ``component_id`` is null only if every id in the group is null. Matching
    depends only on ``doc_id`` and ``text``; other columns break ties for ``is_first``. Texts are never truncated,
    and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word or more, and the threshold must be above 0 and at most 1."
        )
    ship_library(docs_df.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts_df = docs_df.select(
        *row_identity(docs_df), to_valid_utf8("text").alias("text")
    )
    summaries_df = pin(
        summarise_shingle_sets(texts_df, width, exact_threshold).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )

    # Deduplicate identical sets before the join, using the first row as the representative.
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), *ROW_IDENTITY_COLUMNS, "serial"
    )
    by_digest = summaries_df.dropna(subset="digest").groupBy("digest")
    sets_df = pin(
        by_digest.agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    prefix_index_df = build_prefix_index(summaries_df)
    candidates_df = sets_df.withColumn("node", F.xxhash64("digest")).join(
        find_candidate_components(prefix_index_df), "node"
    )
    matches_df = MetricJoin(exact_threshold, count_links, capacity).run(
        _with_shingles(candidates_df, texts_df, width), prefix_index_df
    )

    duplicates_df = sets_df.join(matches_df, "digest", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates_df = duplicates_df.withColumn(
        "component", F.coalesce("component", "digest")
    )
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    groups_df = lookup_join(
        duplicates_df, representatives_df, ["component"]
    ).selectExpr(
        "digest",
        "leader.doc_id AS first_id",
        "leader.serial AS first",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return lookup_join(
        summaries_df.drop("first_shingles"), groups_df, ["digest"], "left"
    ).selectExpr(
        *ROW_IDENTITY_COLUMNS,
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(first = serial, true) AS is_first",
        *["coalesce(n_links, 0) AS n_links"] * count_links,
    )


def _with_shingles(
    candidates_df: DataFrame, texts_df: DataFrame, width: int
) -> DataFrame:
    """Recompute shingles for the candidate sets, which is cheaper than storing them for every document."""

    def compute_shingles(chunk: pa.Array) -> dict[str, pa.Array]:
        return {"shingles": ShingleSets.of_texts(chunk, width).to_binaries()}

    lookup_df = with_join_hint(
        candidates_df.selectExpr(
            "first.doc_id", "first.row_key", "island AS region", "digest", "copies"
        )
    )
    candidate_texts_df = lookup_join(
        texts_df, lookup_df, ROW_IDENTITY_COLUMNS, nulls_match=True
    ).dropDuplicates(["digest"])
    return annotate(
        candidate_texts_df, "text", compute_shingles, "shingles binary"
    ).select("region", "digest", "copies", "shingles")
