"""Similarity joins that prune candidate pairs and then verify each one exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.binding import evaluate_once
from ledgerlight.operators.frames import get_shuffle_partitions, repartition_small_input
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import top_n_per_key
from ledgerlight.sources.scratch import pin

MEMBERS_PER_TILE = 256


def with_group_size(
    rows: DataFrame, keys: Sequence[str], ranked: bool = False
) -> DataFrame:
    """Return the rows whose key occurs more than once, with the count as ``group_size``.

    If ``ranked``, also add ``group_rank``, a number that is unique per key and increases with group size.
    """
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    if ranked:
        # Checkpoint before the sort, which reads its input twice, and after it, so a retry cannot renumber the keys.
        ranks = (
            pin(sizes)
            .orderBy("group_size", *keys)
            .withColumn("group_rank", F.monotonically_increasing_id())
        )
        sizes = pin(ranks).hint("merge")
    return lookup_join(rows, sizes, keys)


def candidate_pairs(
    members: DataFrame,
    keys: Sequence[str],
    member_col: str,
    tile_size: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return the member pairs ``a < b`` that share a key, once per shared key. Requires ``with_group_size`` output.

    This is the last step after pruning, when groups are usually small. A group that is still large is split
    into tiles, and each pair of tiles is joined separately, so no task gets more than two tiles of the group.
    """
    tiled = members.selectExpr(
        *keys,
        f"`{member_col}` AS member",
        f"int(ceil(group_size / {tile_size})) AS tiles",
    )
    tiled = tiled.withColumn("tile", F.expr("int(pmod(xxhash64(member), tiles))"))
    join_keys = [*keys, "row", "column"]
    left = tiled.selectExpr(
        *keys,
        "member AS one",
        "tile AS row",
        "explode(sequence(tile, tiles - 1)) AS column",
    )
    right = tiled.selectExpr(
        *keys, "member AS other", "explode(sequence(0, tile)) AS row", "tile AS column"
    )
    # Use a fixed partition count: the input is small relative to the output, so AQE must not coalesce it.
    return (
        left.repartition(get_shuffle_partitions(members), *join_keys)
        .join(right.hint("shuffle_hash"), join_keys)
        .where("row < column OR one < other")
        .selectExpr(*keys, "least(one, other) AS a", "greatest(one, other) AS b")
    )


def overlap_join(
    members: DataFrame, min_overlap: int, tile_size: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Return the set pairs ``a < b`` with ``shared >= min_overlap`` items, given distinct ``(set_id, item)`` rows.

    Prefix filtering gives exact results without self-joining on frequent items. Each set's ``min_overlap - 1``
    most frequent items form its suffix, and the rest its prefix. Two sets with enough overlap must share a
    prefix item. Suffix items are looked up only for those candidates that can still reach the threshold.
    """
    # Encode items as their frequency rank, which is just as unique as the value and much smaller to shuffle.
    ranked = with_group_size(members, ["item"], ranked=True)
    shared_items = pin(ranked.selectExpr("set_id", "group_rank AS item", "group_size"))
    if min_overlap == 1:
        pairs = candidate_pairs(shared_items, ["item"], "set_id", tile_size)
        return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    suffix_items = top_n_per_key(
        shared_items, ["set_id"], [F.desc("item")], min_overlap - 1
    )
    # Ranks compress so well that Spark would broadcast millions of them, so hint a sort-merge join.
    suffixes = pin(
        suffix_items.groupBy("set_id").agg(
            F.collect_list("item").alias("items"), F.min("item").alias("cut")
        )
    ).hint("merge")
    prefix_items = lookup_join(shared_items, suffixes.drop("items"), ["set_id"]).where(
        "item < cut"
    )
    candidates = (
        candidate_pairs(prefix_items, ["item"], "set_id", tile_size)
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )

    # Shared items below the lower cutoff are already counted, and those at or above the higher cutoff are in both
    # suffixes. That leaves the items in between, which are in one set's suffix and may be in the other's prefix.
    for side in "ab":
        candidates = lookup_join(
            candidates,
            suffixes.toDF(side, f"items_{side}", f"cut_{side}"),
            [side],
            "left",
        )
    viable_pairs = candidates.selectExpr(
        "if(cut_a <= cut_b, b, a) AS set_id",
        "if(cut_a <= cut_b, a, b) AS other",
        "met + size(array_intersect(items_a, items_b)) AS known",
        "filter(items_a || items_b, item -> item < greatest(cut_a, cut_b)) AS in_doubt",
    ).where(f"known + size(in_doubt) >= {min_overlap}")
    probes = viable_pairs.selectExpr(
        "set_id", "other", "known", "explode_outer(in_doubt) AS item"
    )
    memberships = shared_items.selectExpr("set_id", "item", "true AS found").hint(
        "merge"
    )
    return (
        lookup_join(probes, memberships, ["set_id", "item"], "left")
        .where(f"found OR known >= {min_overlap}")
        .groupBy(
            F.least("set_id", "other").alias("a"),
            F.greatest("set_id", "other").alias("b"),
        )
        .agg(F.expr("max(known) + count(found) AS shared"))
        .where(F.col("shared") >= min_overlap)
    )


def jaccard_join(
    sets: DataFrame, threshold: float, bands: int = 24, band_size: int = 7
) -> DataFrame:
    """Return the set pairs ``a < b`` whose exact Jaccard ``similarity`` is at least ``threshold``.

    Each input row holds a ``set_id`` and its distinct ``items``. Candidates come from MinHash LSH: two sets
    are compared only if they agree on all MinHash values of some band. For similarity ``s`` that happens
    with probability ``1 - (1 - s ** band_size) ** bands``: by default 99.6% at 0.8 and 0.5% at 0.3.
    """
    # Hash the set ids to keep the shuffle small. A collision can only add candidates, and all are verified.
    hashed_sets = sets.withColumn("handle", F.xxhash64("set_id"))
    minhash_exprs = (
        f"min(xxhash64(seed ^ {hash_index}L))" for hash_index in range(band_size)
    )
    signatures = pin(
        hashed_sets.repartition(get_shuffle_partitions(sets), "handle")
        .selectExpr("handle", "explode(items) AS item")
        .selectExpr("*", f"explode(sequence(1, {bands})) AS band")
        .selectExpr("handle", "band", "xxhash64(item, band) AS seed")
        .groupBy("handle", "band")
        .agg(F.expr(f"xxhash64({', '.join(minhash_exprs)}) AS bucket"))
        .drop("band")
    )
    pairs = (
        candidate_pairs(with_group_size(signatures, ["bucket"]), ["bucket"], "handle")
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        set_lookup = hashed_sets.selectExpr(
            f"handle AS {side}", f"set_id AS set_{side}", f"items AS items_{side}"
        )
        pairs = lookup_join(pairs, set_lookup, [side], "left")
    return (
        pairs.selectExpr(
            "*", f"{evaluate_once('size(array_intersect(items_a, items_b))')} AS shared"
        )
        .selectExpr(
            "least(set_a, set_b) AS a",
            "greatest(set_a, set_b) AS b",
            "shared / (size(items_a) + size(items_b) - shared) AS similarity",
        )
        .where(F.col("similarity") >= threshold)
    )


def build_fuzzy_match_edges(
    rows: DataFrame, scope: str, text: str, node_col: str
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the nodes whose ``text`` values are at edit distance 1 within a ``scope``.

    Strings must be distinct within a scope. Each is bucketed under itself and every single-character deletion.
    Within a bucket, a string is linked to the shorter string if that exists, otherwise to the previous one with
    the same deletion position. This yields the same components as an all-pairs comparison, with at most one
    edge per character, and bucket size is bounded by the alphabet size times the string length.
    """
    variants = (
        repartition_small_input(rows, node_col)
        .selectExpr(
            scope,
            f"`{node_col}` AS a",
            f"`{text}` AS text",
            f"explode(sequence(0, length(`{text}`))) AS cut",
        )
        .withColumn(
            "variant", F.expr("left(text, cut - 1) || substring(text, cut + 1)")
        )
    )
    # Key the buckets by a 128-bit hash to keep the many variant rows narrow in the shuffle.
    bucketed = variants.select(
        "a",
        "cut",
        F.xxhash64(scope, "variant").alias("high"),
        F.xxhash64("variant", scope).alias("low"),
    )
    bucket_window = Window.partitionBy("high", "low").orderBy("cut", "a")
    deletion_match = F.first(F.expr("if(cut = 0, a, null)")).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    substitution_match = F.when(
        F.lag("cut").over(bucket_window) == F.col("cut"), F.lag("a").over(bucket_window)
    )
    return bucketed.select(
        "a", F.coalesce(deletion_match, substitution_match).alias("b")
    ).where("a != b")
