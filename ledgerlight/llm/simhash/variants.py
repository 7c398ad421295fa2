"""Find fingerprints within a small Hamming distance using an equi-join on deletion variants.

If two fingerprints within distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs by at most one
bit. Those segments become equal when that bit is replaced by a wildcard, so every single-wildcard variant of every
segment is indexed and the index is self-joined (Zhang et al., "HmSearch", 2013).

Fingerprints with the same value in a segment form a *cell*, and variants are generated per cell. Each variant is
therefore shared by at most two cells, however skewed the values are. Two cells that share a variant form a
*candidate pair*, as does a cell with itself, and their members are verified against each other. A pair with an
oversized (``crowded``) cell is instead split recursively on the remaining (``undecided``) bits. For ``k = 3`` these
shrink from 64 to 32, 16 and 8, at which point no cell can have more than 1,024 members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.support import arrays
from ledgerlight.operators.frames import union_all
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import ScratchDirectory, pin
from ledgerlight.sources.shipping import ship_library

FINGERPRINT_BITS = 64
REGION_CAPACITY = 1024
COMPARISON_BATCH_SIZE = 1 << 20

CELL_KEYS = ["value", "scope"]
CELL_PAIR_KEYS = ["scope", "low", "high"]


def find_spanning_edges(
    fingerprints: DataFrame, most_bits: int, capacity: int = REGION_CAPACITY
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the distinct ``fingerprint`` values.

    Two fingerprints match if their Hamming distance is at most ``most_bits``. Each task reduces its verified
    matches to a spanning forest, so a dense cluster does not emit all of its pairs.
    """
    if not 0 <= most_bits < FINGERPRINT_BITS:
        raise ValueError(
            f"Fingerprints can link at 0 to {FINGERPRINT_BITS - 1} differing bits."
        )
    ship_library(fingerprints.sparkSession)
    num_segments = most_bits // 2 + 1
    num_bits = FINGERPRINT_BITS
    edge_dfs = []
    members = fingerprints.selectExpr(
        "0L AS region", "fingerprint", "fingerprint AS undecided"
    )
    with ScratchDirectory(fingerprints.sparkSession) as scratch:
        while members is not None:
            segments = _split_into_segments(members, num_bits, num_segments)
            is_oversized = (F.count("*") > capacity) & F.lit(num_bits > num_segments)
            cells = segments.groupBy(*CELL_KEYS).agg(
                (F.count("*") > 1).alias("shared"), is_oversized.alias("crowded")
            )
            cells, num_oversized = scratch.pin_measured(cells, F.count_if("crowded"))
            cell_pairs = scratch.pin(
                _find_candidate_cell_pairs(cells, -(-num_bits // num_segments))
            )
            pairs_by_cell = cell_pairs.selectExpr(
                "*", "explode(array_distinct(array(low, high))) AS value"
            )
            candidates = lookup_join(segments, pairs_by_cell, CELL_KEYS)
            edge_dfs.append(_verify(candidates.where("NOT crowded"), most_bits))
            regions = candidates.where("crowded").select(
                F.xxhash64(*CELL_PAIR_KEYS).alias("region"), *members.columns[1:]
            )
            members, num_bits = (
                scratch.pin(regions) if num_oversized else None
            ), num_bits - num_bits // num_segments
        return pin(union_all(edge_dfs))


def _split_into_segments(
    members: DataFrame, num_bits: int, num_segments: int
) -> DataFrame:
    """Explode each member into one row per segment of ``undecided``, with the segment's ``value`` and remaining bits.

    ``scope`` is a hash of the region and segment index. A hash collision can only add extra candidates.
    """

    def bit_range_sql(start: int, stop: int) -> str:
        mask = -1 if stop - start == FINGERPRINT_BITS else (1 << stop - start) - 1
        return f"(shiftrightunsigned(undecided, {start}) & {mask}L)"

    segment_exprs = (
        f"""struct(
            xxhash64(region, {segment_index}) AS scope,
            {bit_range_sql(start, stop)} AS value,
            {bit_range_sql(0, start)} | shiftleft({bit_range_sql(stop, num_bits)}, {start}) AS undecided)"""
        for segment_index, (start, stop) in enumerate(
            pairwise(num_bits * i // num_segments for i in range(num_segments + 1))
        )
    )
    return members.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )


def _find_candidate_cell_pairs(cells: DataFrame, segment_bits: int) -> DataFrame:
    """Return ``low`` and ``high`` values for cells that share a variant, plus a self-pair for each multi-member cell."""
    variants = cells.selectExpr(
        "*", f"explode(sequence(0, {segment_bits - 1})) AS wildcard"
    )
    variants = variants.withColumn("low", F.expr("value & ~shiftleft(1L, wildcard)"))
    join_keys = ["low", "wildcard", "scope"]
    bit_unset = variants.where("value = low").select(*join_keys, "crowded")
    bit_set = variants.where("value != low").select(
        *join_keys, F.col("crowded").alias("other_crowded")
    )
    neighbours = (
        bit_unset.hint("merge")
        .join(bit_set, join_keys)
        .selectExpr(
            "scope",
            "low",
            "low | shiftleft(1L, wildcard) AS high",
            "crowded OR other_crowded AS crowded",
        )
    )
    return neighbours.union(
        cells.where("shared").selectExpr(
            "scope", "value AS low", "value AS high", "crowded"
        )
    )


def _verify(attending: DataFrame, most_bits: int) -> DataFrame:
    """Compare the members of each candidate cell pair. Neither cell is oversized, so each fits in a single row."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_build_spanning_forest(*batch.columns, most_bits)),
                names=["a", "b"],
            )

    member_lists = (
        F.expr(f"collect_list(fingerprint) FILTER (WHERE value = {side}) AS {side}s")
        for side in ("low", "high")
    )
    return (
        attending.groupBy(*CELL_PAIR_KEYS)
        .agg(*member_lists)
        .select("lows", "highs")
        .mapInArrow(build_forests, "a long, b long")
    )


def _build_spanning_forest(
    lows: pa.ListArray, highs: pa.ListArray, most_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root fingerprint in a batch of cell pairs to its root, the component's minimum."""
    left = lows.flatten().to_numpy()
    right = highs.flatten().to_numpy()
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    pair_ids = arrays.segment_ids(lows.value_lengths().to_numpy())
    high_sizes = highs.value_lengths().to_numpy()
    candidate_starts = arrays.sizes_to_offsets(high_sizes)[pair_ids]
    candidate_counts = high_sizes[pair_ids]
    roots = np.arange(len(nodes))
    batch_starts = np.flatnonzero(
        arrays.is_run_start(
            arrays.sizes_to_offsets(candidate_counts)[:-1] // COMPARISON_BATCH_SIZE
        )
    )
    for start, stop in pairwise([*batch_starts, len(left)]):
        left_idx = start + arrays.segment_ids(candidate_counts[start:stop])
        right_idx = arrays.concat_ranges(
            candidate_starts[start:stop], candidate_counts[start:stop]
        )
        is_match = (
            np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
            <= most_bits
        )
        endpoints = (
            roots[node_ids[left_idx[is_match]]],
            roots[node_ids[len(left) + right_idx[is_match]]],
        )
        roots = arrays.label_components(len(nodes), *endpoints)[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
