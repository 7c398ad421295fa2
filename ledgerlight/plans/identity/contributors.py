"""Contributor entity resolution across name variants, addresses and employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.labels import normalise_text
from ledgerlight.operators.frames import repartition_small_input
from ledgerlight.operators.graph import connected_components
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.pairs import build_fuzzy_match_edges
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader

RECEIPT_COLUMNS = [
    "filing_id",
    "amend_id",
    "line_item",
    "ctrib_naml",
    "ctrib_namf",
    "ctrib_zip4",
]
# Normalized employer values that do not identify an employer.
EMPLOYER_PLACEHOLDERS = (
    "",
    "none",
    "n a",
    "na",
    "retired",
    "self",
    "self employed",
    "not employed",
    "unemployed",
    "homemaker",
)
# Below this length, a one-character difference is as likely to be a different name as a typo.
MIN_FUZZY_NAME_LENGTH = 10
# Suffixes that distinguish relatives with the same name.
GENERATIONAL_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = lookup_join(nodes, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def group_name_variants(receipts: DataFrame) -> DataFrame:
    """Cluster individuals' name variants within each zip code and label each cluster with its most frequent spelling."""
    spellings = pin(
        receipts.where(
            "entity_cd = 'IND' AND trim(ctrib_naml) != '' AND ctrib_zip4 RLIKE '^[0-9]{5}'"
        )
        .groupBy(
            F.expr("left(ctrib_zip4, 5) AS zip5"),
            F.concat_ws(
                ", ", normalise_text("ctrib_naml"), normalise_text("ctrib_namf")
            ).alias("spelling"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_component(
        spellings, build_fuzzy_match_edges(spellings, "zip5", "spelling", "node")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(struct(-row_count, spelling)).spelling AS main_spelling"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["component"], "left").drop("node", "component")


def normalize_text_sql(text_expr: str) -> str:
    """Return a SQL expression that lowercases text, removes punctuation and collapses whitespace."""
    return rf"trim(regexp_replace(replace(lower(coalesce({text_expr}, '')), '\'', ''), r'[^\p{{L}}\p{{N}}]+', ' '))"


def add_contributor_attributes(receipts: DataFrame) -> DataFrame:
    """Add the contributor's normalized ``name``, ``suffix``, ``given_id`` and ``clues``, and their ``profile`` hash.

    ``clues`` holds the blocking keys, from strongest to weakest: zip code, employer, and city with occupation.
    """
    blocking_keys_sql = f"""array_compact(array(
        'zip|' || zip5,
        if(emp IN {EMPLOYER_PLACEHOLDERS}, null, 'employer|' || emp),
        if(city = '', null, 'town|' || city || '|' || occ)
    ))"""
    return (
        repartition_small_input(receipts, *RECEIPT_COLUMNS)
        .selectExpr(
            *RECEIPT_COLUMNS,
            "trim(cmte_id) AS given_id",
            f"nullif({normalize_text_sql('ctrib_naml')}, '') || ',' || {normalize_text_sql('ctrib_namf')} AS name",
            "regexp_substr(ctrib_zip4, '[0-9]{5}') AS zip5",
            "lower(btrim(ctrib_nams, ' .,')) AS suffix",
            f"{normalize_text_sql('ctrib_emp')} AS emp",
            "lower(trim(ctrib_city)) AS city",
            "coalesce(lower(trim(ctrib_occ)), '') AS occ",
        )
        .selectExpr(
            *RECEIPT_COLUMNS,
            "given_id",
            "name",
            "suffix",
            f"{blocking_keys_sql} AS clues",
        )
        .withColumn(
            "suffix",
            F.when(F.col("suffix").isin(*GENERATIONAL_SUFFIXES), F.col("suffix")),
        )
        .withColumn(
            "profile",
            F.xxhash64(
                "name",
                F.lit("|"),
                "suffix",
                F.lit("|"),
                "given_id",
                F.lit("|"),
                "clues",
            ),
        )
    )


def build_contributor_profiles(
    enriched_receipts: DataFrame, names: DataFrame
) -> DataFrame:
    """Return one row per profile, with a ``node`` id hashed from its name and strongest blocking key.

    A profile that matches a registered filer, by id or by an organisation name that only one filer has
    ever used, is assigned that filer's node instead.
    """
    registered_filers = names.selectExpr(
        "trim(filer_id) AS filer_id", "naml", "namf"
    ).where("filer_id != ''")
    filers_by_id = registered_filers.selectExpr(
        "filer_id AS given_id", "filer_id AS filer_by_id"
    ).distinct()
    filers_by_name = (
        registered_filers.where(normalise_text("namf") == "")
        .groupBy(F.expr(f"{normalize_text_sql('naml')} || ',' AS name"))
        .agg(
            F.expr(
                "if(min(filer_id) = max(filer_id), min(filer_id), null) AS filer_by_name"
            )
        )
    )
    profiles = enriched_receipts.groupBy("profile").agg(
        *(
            F.any_value(column).alias(column)
            for column in ("name", "suffix", "given_id", "clues")
        ),
        F.expr(
            "max(concat_ws(', ', nullif(trim(ctrib_naml), ''), nullif(trim(ctrib_namf), ''))) AS shown"
        ),
        F.count("*").alias("receipts"),
    )
    return (
        lookup_join(
            lookup_join(profiles, filers_by_id, ["given_id"], "left"),
            filers_by_name,
            ["name"],
            "left",
        )
        .withColumn("filer_id", F.coalesce("filer_by_id", "filer_by_name"))
        .drop("given_id", "filer_by_id", "filer_by_name")
        .where("name IS NOT NULL OR filer_id IS NOT NULL")
        .withColumn(
            "node",
            F.expr(
                "if(filer_id IS NULL, xxhash64(name, get(clues, 0)), xxhash64('filer', filer_id))"
            ),
        )
    )


def build_identity_edges(profiles: DataFrame, shortest_fuzzy_name: int) -> DataFrame:
    """Build edges between profiles that share a blocking key and a name. Names within a zip code may differ by a typo."""
    match_keys = ["clue", "name"]
    exploded_profiles = profiles.where("name IS NOT NULL").select(
        F.explode("clues").alias("clue"), "name", "node", "filer_id"
    )
    hubs = pin(
        exploded_profiles.groupBy(*match_keys).agg(
            F.min("node").alias("hub"),
            F.max("node").alias("other"),
            F.count("filer_id").alias("registered"),
        )
    )
    exact_edges = lookup_join(
        exploded_profiles, hubs.where("hub != other"), match_keys
    ).selectExpr("node AS a", "hub AS b")
    # Exclude committees from fuzzy matching: their names can differ by a single character, such as in a year.
    fuzzy_candidates = hubs.where(
        f"registered = 0 AND length(name) >= {shortest_fuzzy_name} AND name NOT RLIKE '[0-9]' AND clue LIKE 'zip|%'"
    )
    return exact_edges.union(
        build_fuzzy_match_edges(fuzzy_candidates, "clue", "name", "hub")
    )


def split_conflicting_components(members: DataFrame) -> DataFrame:
    """Add an ``identity_id`` that splits each ``component`` on conflicting filer ids or suffixes.

    Transitive matches can connect two registered ids, or Jr and Sr. Each then gets its own identity.
    Profiles missing the conflicting value could match either, so they form a separate identity flagged ``ambiguous``.
    """
    components = members.groupBy("component").agg(
        F.min("node").alias("least_node"),
        F.expr("coalesce(min(filer_id) != max(filer_id), false) AS several_filers"),
        F.expr("coalesce(min(suffix) != max(suffix), false) AS several_suffixes"),
    )
    return lookup_join(members, components, ["component"]).selectExpr(
        *members.columns,
        "xxhash64(least_node, if(several_filers, filer_id, null), '|', if(several_suffixes, suffix, null)) identity_id",
        "several_filers AND filer_id IS NULL OR several_suffixes AND suffix IS NULL AS ambiguous",
    )


def resolve_identities(
    receipts: DataFrame,
    names: DataFrame,
    shortest_fuzzy_name: int = MIN_FUZZY_NAME_LENGTH,
) -> DataFrame:
    """Return every receipt with its contributor's resolved identity, or null if no contributor is identified.

    ``identity_name`` comes from the identity's most frequent profile, ``identity_filer_id`` is set if it is a
    registered filer, and ``identity_receipts`` counts its rows across all amendments. Suffixes and ids are
    often omitted, so a missing value alone never splits an identity, but conflicting values always do.
    """
    enriched_receipts = pin(add_contributor_attributes(receipts))
    profiles = pin(build_contributor_profiles(enriched_receipts, names))
    members = split_conflicting_components(
        _with_component(profiles, build_identity_edges(profiles, shortest_fuzzy_name))
    )
    identities = members.groupBy("identity_id").agg(
        F.expr("min(struct(name IS NULL, -receipts, shown)).shown AS identity_name"),
        F.min("filer_id").alias("identity_filer_id"),
        F.sum("receipts").alias("identity_receipts"),
        F.bool_or("ambiguous").alias("ambiguous"),
    )
    resolved_profiles = lookup_join(
        members.select("profile", "identity_id"), identities, ["identity_id"], "left"
    )
    return lookup_join(
        enriched_receipts, resolved_profiles, ["profile"], "left"
    ).select(*RECEIPT_COLUMNS, *identities.columns)


def contributor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster individual contributors' names within each zip code by transitively matching single typos."""
    return group_name_variants(TableReader(spark, data_dir)["rcpt"])


def resolve_contributor_identities(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest_fuzzy_name: int = MIN_FUZZY_NAME_LENGTH,
) -> DataFrame:
    """Match receipts from the same person or business across changes of spelling, address and employer.

    Fuzzy matching applies only to names of at least ``shortest_fuzzy_name`` characters.
    """
    return resolve_identities(
        *TableReader(spark, data_dir).read("rcpt", "filername"), shortest_fuzzy_name
    )
