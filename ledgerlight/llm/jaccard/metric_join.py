"""Distributed Jaccard similarity self-join using recursive pivot partitioning.

A region (partition) that fits in one task is joined locally. Larger regions are split recursively by pivots.
A region that no longer shrinks, such as a large cluster of near-duplicates, is bucketed into rings by distance
from its pivot. Two rings need no comparison if their radii sum to at most the distance threshold (all pairs
match) or differ by more than it (no pairs match). The remaining ring pairs are compared in task-sized tiles.
Distance bounds cannot prune the remainder region, whose sets are far from all pivots. It is repartitioned by
shared rare shingles, so its cost scales with the number of such neighbours, not quadratically with its size.

Matching pairs (links) are never shuffled. Each task emits only a link count per member and an anchor: one member
of the same connected component.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.jaccard import regions
from ledgerlight.llm.jaccard.islands import split_sparse_regions
from ledgerlight.llm.jaccard.shingles import ShingleSets
from ledgerlight.llm.support.arrays import label_components
from ledgerlight.llm.support.words import dictionary_encode
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.graph import connected_components
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import top_n_per_key
from ledgerlight.sources.scratch import ScratchDirectory, pin

# Task capacity is measured in members; a set counts as one extra member per SHINGLES_PER_MEMBER shingles.
REGION_CAPACITY = 1024
SHINGLES_PER_MEMBER = 1024
RINGS_PER_RADIUS = 16

OVERSIZED_STATES = ("crowded", "stuck")
MEMBER_COLUMNS = ("region", "digest", "copies", "load", "shingles", "home")
LINK_RESULT_SCHEMA = pa.schema(
    {"digest": pa.binary(), "anchor": pa.binary(), "n_links": pa.int64()}
)


class MetricJoin:
    """Finds all pairs of distinct sets whose Jaccard similarity is at least ``threshold``.

    If ``count_links`` is false, members already known to be connected are not compared, which yields the same
    components. This skips tiling for the inner rings of a dense cluster; the outer rings still take quadratic time.
    """

    def __init__(
        self, threshold: Fraction, count_links: bool, capacity: int = REGION_CAPACITY
    ):
        self._threshold = threshold
        self._count_links = count_links
        self._capacity = capacity
        self._radius = float(1 - threshold)

    def run(self, sets_df: DataFrame, holders_df: DataFrame | None = None) -> DataFrame:
        """Return the ``component`` of each linked ``digest``, and ``n_links``: the total ``copies`` of its matches.

        ``sets_df`` must also have ``shingles`` and an initial ``region``. Sets in different regions are not compared.
        ``holders_df`` describes which sets contain each prefix shingle. Without it, a remainder region that pivots
        cannot shrink is compared in tiles.
        """
        with ScratchDirectory(sets_df.sparkSession) as scratch:
            load = F.expr(f"1 + octet_length(shingles) div {8 * SHINGLES_PER_MEMBER}")
            small_df, oversized_df, _ = self._sort_out(
                _init_region_members(
                    sets_df.withColumns({"load": load, "home": F.lit(True)})
                ),
                scratch,
            )
            # Components of an unsplit region are final. Partial results from split regions must be merged.
            result_df = self._join(small_df).withColumnRenamed("anchor", "component")
            if oversized_df is not None:
                partial_df = scratch.pin(
                    self._join_crowded(oversized_df, holders_df, scratch)
                )
                components_df = connected_components(
                    partial_df.selectExpr("digest AS a", "anchor AS b")
                )
                link_counts_df = partial_df.groupBy("digest").agg(
                    F.sum("n_links").alias("n_links")
                )
                result_df = result_df.unionByName(
                    link_counts_df.join(
                        components_df.toDF("digest", "component"), "digest"
                    )
                )
            return pin(result_df)

    def _join_crowded(
        self,
        oversized_df: DataFrame,
        holders_df: DataFrame | None,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        small_dfs, unsplittable_dfs = [], []

        def split_oversized(pending_df: DataFrame | None) -> None:
            while pending_df is not None:
                small_df, pending_df, unsplittable_df = self._sort_out(
                    self._split(pending_df, scratch), scratch
                )
                small_dfs.append(small_df)
                unsplittable_dfs.extend(
                    [] if unsplittable_df is None else [unsplittable_df]
                )

        split_oversized(oversized_df)
        remainder_df = (
            union_all(unsplittable_dfs).where("is_remainder")
            if unsplittable_dfs and holders_df is not None
            else None
        )
        if remainder_df is not None and not remainder_df.isEmpty():
            unsplittable_dfs[:] = [
                df.where("NOT is_remainder") for df in unsplittable_dfs
            ]
            regrouped_df = split_sparse_regions(
                remainder_df.select(*MEMBER_COLUMNS), holders_df, scratch
            )
            small_df, oversized_df, _ = self._sort_out(
                _init_region_members(regrouped_df), scratch
            )
            small_dfs.append(small_df)
            split_oversized(oversized_df)
        if not unsplittable_dfs:
            return self._join(union_all(small_dfs))
        inferred_links_df, tiles_df = self._rings(union_all(unsplittable_dfs), scratch)
        return self._join(union_all([*small_dfs, tiles_df])).unionByName(
            inferred_links_df
        )

    def _sort_out(
        self, members_df: DataFrame, scratch: ScratchDirectory
    ) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
        """Classify members by region state: fits in one task, needs splitting, or did not shrink when split."""
        members_df = scratch.pin(members_df)
        state = F.expr(
            f"""CASE WHEN NOT bool_or(home) THEN 'deserted' WHEN sum(load) <= {self._capacity} THEN NULL
            WHEN sum(load) > {1 - regions.MIN_SPLIT_PROGRESS}d * max(parent_load) THEN 'stuck' ELSE 'crowded' END"""
        )
        is_remainder = (F.min("distance") >= regions.MAX_PIVOT_DISTANCE).alias(
            "is_remainder"
        )
        states_df = members_df.groupBy("region").agg(
            state.alias("state"), F.sum("load").alias("region_load"), is_remainder
        )
        states_df = with_join_hint(states_df.dropna(subset="state"))
        present_states = {
            row.state for row in states_df.select("state").distinct().collect()
        }
        classified_df = lookup_join(members_df, states_df, ["region"], "left")
        oversized_df, unsplittable_df = (
            classified_df.where(f"state = '{name}'") if name in present_states else None
            for name in OVERSIZED_STATES
        )
        return (
            classified_df.where("state IS NULL").select(
                *MEMBER_COLUMNS, F.lit(True).alias("sought")
            ),
            oversized_df,
            unsplittable_df,
        )

    def _split(self, members_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Split each region into the Voronoi cells of its pivots, replicating the pivots to every slice of the region."""
        sample_df = top_n_per_key(
            members_df.where("home"), ["region"], ["digest"], regions.PIVOT_SAMPLE_SIZE
        )
        pivots_df = sample_df.groupBy("region").applyInArrow(
            _build_pivot_table, "region long, region_load long, pivot binary"
        )
        num_slices = F.ceil(F.col("region_load") / self._capacity)
        sliced_df = members_df.select(
            *MEMBER_COLUMNS, "region_load", _hash_to_slice(num_slices).alias("slice")
        )
        replicated_pivots_df = scratch.pin(pivots_df).select(
            "region", "pivot", _explode_slices(num_slices).alias("slice")
        )
        radius = self._radius

        def assign_cells(group: pa.Table, pivot_table: pa.Table) -> pa.Table:
            if not group.num_rows:
                return pa.table({})
            sets = ShingleSets.of_binaries(group["shingles"].combine_chunks())
            # Sort the pivots so that cell ids are consistent across slices.
            sorted_pivots = ShingleSets.of_binaries(
                pivot_table.sort_by("pivot")["pivot"].combine_chunks()
            )
            assignments = regions.assign_to_cells(
                sets, group["home"].to_numpy(), list(sorted_pivots), radius
            )
            rows = group.take(assignments.member)
            cell_columns = {
                "home": assignments.home,
                "cell": assignments.cell,
                "distance": assignments.distance,
            }
            return pa.table(
                {**dict(zip(rows.column_names, rows.columns)), **cell_columns}
            )

        schema = sliced_df.withColumns(
            {"cell": F.lit(0).cast("long"), "distance": F.lit(0.0)}
        ).schema.toNullable()
        cogrouped = sliced_df.groupBy("region", "slice").cogroup(
            replicated_pivots_df.groupBy("region", "slice")
        )
        cells_df = cogrouped.applyInArrow(assign_cells, schema).withColumn(
            "region", F.xxhash64("region", "cell")
        )
        return cells_df.select(
            *MEMBER_COLUMNS, "distance", F.col("region_load").alias("parent_load")
        )

    def _rings(
        self, members_df: DataFrame, scratch: ScratchDirectory
    ) -> tuple[DataFrame, DataFrame]:
        """Return the link results implied by pivot distances, and tiles for the pairs that still need comparing."""
        ring_width = max(self._radius, 0.01) / RINGS_PER_RADIUS
        members_df = members_df.select(
            *MEMBER_COLUMNS,
            "distance",
            F.ceil(F.col("distance") / ring_width).alias("ring"),
        )
        rings_df = scratch.pin(
            members_df.groupBy("region", "ring").agg(
                F.min("distance").alias("inner"),
                F.max("distance").alias("outer"),
                F.sum("copies").alias("copies"),
                F.min("digest").alias("anchor"),
                F.least(F.ceil(F.sum("load") * 2 / self._capacity), F.count("*")).alias(
                    "slices"
                ),
            )
        )
        # A ring is "settled" (known to be connected) if all its members match every member of the innermost ring.
        ring_window = Window.partitionBy("region").orderBy("ring")
        safe_radius = self._radius - regions.EPSILON
        is_settled = F.col("outer") + F.first("outer").over(ring_window) <= safe_radius
        rings_df = rings_df.withColumns(
            {"settled": is_settled, "anchor": F.first("anchor").over(ring_window)}
        )
        # A region has at most 1 / ring_width + 1 rings, so this self-join stays small.
        left_df, right_df = (
            rings_df.select("region", F.struct("*").alias(side)) for side in "ab"
        )
        ring_pairs_df = left_df.join(right_df, "region")
        all_match = F.col("a.outer") + F.col("b.outer") <= safe_radius
        none_match = (
            F.expr("greatest(a.inner - b.outer, b.inner - a.outer)")
            > self._radius + regions.EPSILON
        )
        is_resolved = (
            all_match if self._count_links else F.expr("a.settled AND b.settled")
        )

        ring_links = ring_pairs_df.where(all_match).groupBy(
            "region", "a.ring", "a.anchor"
        )
        ring_links = ring_links.agg(
            F.sum("b.copies").alias("linked"),
            F.expr("bool_or(a.ring = b.ring) AS counts_itself"),
        )
        inferred_links_df = lookup_join(
            members_df.drop("shingles"), with_join_hint(ring_links), ["region", "ring"]
        ).selectExpr(
            "digest",
            "anchor",
            "if(home, linked - if(counts_itself, copies, 0), 0) AS n_links",
        )
        candidate_pairs_df = with_join_hint(
            ring_pairs_df.where(~is_resolved & ~none_match).selectExpr(
                "region",
                "a.ring AS ring_a",
                "a.slices AS slices_a",
                "b.ring AS ring_b",
                "b.slices AS slices_b",
            )
        )
        return inferred_links_df, _replicate_to_tiles(
            members_df.where("home"), candidate_pairs_df, "a"
        ).union(_replicate_to_tiles(members_df, candidate_pairs_df, "b"))

    def _join(self, members_df: DataFrame) -> DataFrame:
        """Self-join each region within a single task. Only links to ``sought`` members are counted."""
        threshold = self._threshold

        def join_region(group: pa.Table) -> pa.Table:
            group = group.sort_by("digest")
            sets = ShingleSets.of_binaries(group["shingles"].combine_chunks())
            pair_batches = list(
                regions.find_similar_pairs(sets, group["home"].to_numpy(), threshold)
            )
            source, target = (
                map(np.concatenate, zip(*pair_batches))
                if pair_batches
                else np.zeros((2, 0), np.int64)
            )
            weights = group["copies"].to_numpy() * group["sought"].to_numpy()
            # A tile that pairs a slice with itself contains each set twice, so exclude self-matches by digest.
            digest_ids = dictionary_encode(group["digest"].combine_chunks())[0]
            n_links = np.bincount(
                source,
                weights[target] * (digest_ids[source] != digest_ids[target]),
                len(sets),
            ).astype(int)
            linked_rows = np.flatnonzero(np.bincount(np.concatenate([source, target])))
            anchors = label_components(len(sets), source, target)[linked_rows]
            digests = group["digest"]
            return pa.table(
                [
                    digests.take(linked_rows),
                    digests.take(anchors),
                    n_links[linked_rows],
                ],
                schema=LINK_RESULT_SCHEMA,
            )

        return members_df.groupBy("region").applyInArrow(
            join_region, from_arrow_schema(LINK_RESULT_SCHEMA)
        )


def _init_region_members(members_df: DataFrame) -> DataFrame:
    """Add default ``distance`` and ``parent_load`` columns for regions that did not come from a pivot split."""
    return members_df.withColumns(
        {"distance": F.lit(0.0), "parent_load": F.lit(None).cast("long")}
    )


def _build_pivot_table(sample: pa.Table) -> pa.Table:
    pivots = regions.choose_pivots(
        ShingleSets.of_binaries(sample.sort_by("digest")["shingles"].combine_chunks())
    )
    serialized_pivots = pa.array([pivot.tobytes() for pivot in pivots])
    return sample.select(["region", "region_load"])[: len(pivots)].append_column(
        "pivot", serialized_pivots
    )


def _replicate_to_tiles(
    members_df: DataFrame, candidate_pairs_df: DataFrame, side: str
) -> DataFrame:
    """Replicate members to every tile that pairs their ring slice with a slice of the other ring.

    Side ``a`` is marked ``home`` (the probe side) and side ``b`` is marked ``sought``.
    """
    other_side = "b" if side == "a" else "a"
    joined_df = lookup_join(
        members_df,
        candidate_pairs_df.withColumn("ring", F.col(f"ring_{side}")),
        ["region", "ring"],
    )
    tiled_df = joined_df.withColumn(
        f"slice_{side}", _hash_to_slice(F.col(f"slices_{side}"))
    )
    tiled_df = tiled_df.withColumn(
        f"slice_{other_side}", _explode_slices(F.col(f"slices_{other_side}"))
    )
    tile_id = F.xxhash64("region", "ring_a", "slice_a", "ring_b", "slice_b")
    side_flags = {"home": F.lit(side == "a"), "sought": F.lit(side == "b")}
    return tiled_df.withColumns({"region": tile_id, **side_flags}).select(
        *MEMBER_COLUMNS, "sought"
    )


def _hash_to_slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), num_slices)


def _explode_slices(num_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_slices - 1))
