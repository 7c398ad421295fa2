"""Find filer ids that may belong to the same organisation, by cross-reference or name similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.graph import connected_components
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.pairs import candidate_pairs, jaccard_join, with_group_size
from ledgerlight.plans.identity.names import get_latest_names
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

GRAM_LENGTH = 3


def group_filer_aliases(names: DataFrame) -> DataFrame:
    """Group filers into the connected components of the cross-reference graph.

    Ids that appear only in ``xref_filer_id`` connect filers but are not group members themselves.
    """
    edges = names.selectExpr(
        "nullif(trim(filer_id), '') AS a", "nullif(trim(xref_filer_id), '') AS b"
    )
    members = (
        edges.selectExpr("a AS node")
        .dropna()
        .distinct()
        .join(connected_components(edges, stars_first=False), "node", "left")
        .selectExpr("node AS filer_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("filer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "left").drop("component")


def find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of filers whose current names have a trigram Jaccard similarity of at least ``threshold``.

    Names are deduplicated before the similarity join. Exact matches are always included.
    """
    normalized_names = get_latest_names(names).selectExpr(
        "filer_id", "trim(regexp_replace(lower(full_name), ' +', ' ')) AS name"
    )
    filers = pin(normalized_names.where(F.length("name") >= GRAM_LENGTH))
    ngrams_sql = (
        f"array_distinct(regexp_extract_all(name, '(?s)(?=(.{{{GRAM_LENGTH}}})).', 1))"
    )
    similar_pairs = jaccard_join(
        filers.select("name")
        .distinct()
        .selectExpr("name AS set_id", f"{ngrams_sql} AS items"),
        threshold,
    )
    for side in "ab":
        similar_pairs = lookup_join(
            similar_pairs, filers.toDF(f"filer_{side}", side), [side]
        )
    exact_matches = candidate_pairs(
        with_group_size(filers, ["name"]), ["name"], "filer_id"
    )
    fuzzy_matches = similar_pairs.selectExpr(
        "least(filer_a, filer_b) AS filer_a",
        "greatest(filer_a, filer_b) AS filer_b",
        "similarity",
    )
    return fuzzy_matches.union(exact_matches.selectExpr("a", "b", "1d"))


def filer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group filer ids that are linked directly or transitively by cross-references."""
    return group_filer_aliases(TableReader(spark, data_dir)["filername"])


def similar_filer_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find filers with identical or near-identical current names, which may be duplicate registrations."""
    return find_similar_names(TableReader(spark, data_dir)["filername"], threshold)
