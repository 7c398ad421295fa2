"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

A posting is one non-zero component of one row. Its magnitude is quantised to an impact, and postings with the
same dimension and impact form a segment. Queries accumulate segments in descending impact order, skipping
dimensions in which the query is zero. By the Cauchy-Schwarz inequality, a row's score can still change by at most
the query norm times the norm of the row's residual. Rows that this bound excludes for all active queries are
pruned. A query terminates early once only a few candidates remain, and those are rescored exactly.

The index is split into shards, which are searched in waves. Once the first wave gives a query a score lower bound
(its floor), the query skips any shard whose largest row norm cannot reach that bound.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.waves import HIT_COLUMNS, tag_shards, search_in_waves
from ledgerlight.sources.scratch import ScratchDirectory, pin
from ledgerlight.sources.shipping import ship_library

SHARD_ROWS, BLOCK_ROWS = 8192, 4096
COMPONENTS_PER_GROUP = 1 << 20
MAX_ACCUMULATORS = 1 << 20
LEVELS, LEVEL_RATIO = 16, 0.78
RESCORED_PER_RESULT = 16
LONG_LIMIT = 2**63


class ImpactIndex(NamedTuple):
    """A sharded index. ``rows`` holds each shard's serialised ``postings``, and ``shards`` is the shard count."""

    rows: DataFrame
    shards: int


class Candidates(NamedTuple):
    """Top-k candidate (``query``, ``row``) pairs, and the number of ``postings`` processed to find them."""

    query: np.ndarray
    row: np.ndarray
    postings: int


def quantise(
    vectors_df: DataFrame,
    scale: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    A component that overflows 64 bits raises an error that includes the row's id.
    """
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    overflow_error = F.raise_error(
        F.concat(
            F.lit("A component does not fit 64 bits in vector "),
            F.col(id_col).cast("string"),
        )
    )
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    floored = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < float(LONG_LIMIT), F.floor(x)).otherwise(
            overflow_error
        ),
    )
    valid_df = vectors_df.where(F.col(id_col).isNotNull() & is_finite)
    return valid_df.select(
        F.col(id_col).cast("long").alias("vec_id"), floored.alias("vector")
    )


def build_index(vectors_df: DataFrame, shard_rows: int = SHARD_ROWS) -> ImpactIndex:
    """Build a reusable index over all rows of integer vectors, as returned by ``quantise``.

    Each shard has about ``shard_rows`` rows, or fewer for high-dimensional vectors. Duplicate rows are also
    distributed across shards.
    """
    ship_library(vectors_df.sparkSession)
    hashed_df = vectors_df.select(
        "vec_id", "vector", F.xxhash64(F.monotonically_increasing_id()).alias("lot")
    )
    size_stats = F.array(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)))
    materialised_df, (num_rows, num_dims) = ScratchDirectory(
        vectors_df.sparkSession
    ).pin_measured(hashed_df, size_stats)
    num_shards = max(
        1, -(-num_rows // shard_rows), -(-num_rows * num_dims // COMPONENTS_PER_GROUP)
    )

    def build_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        return pa.table(
            {
                "postings": [
                    Shard.of(
                        group["vec_id"].to_numpy(), _to_padded_matrix(group["vector"])
                    ).to_bytes()
                ]
            }
        )

    shard_groups = materialised_df.withColumn(
        "lot", F.pmod("lot", F.lit(num_shards))
    ).groupBy("lot")
    return ImpactIndex(
        pin(tag_shards(shard_groups.applyInArrow(build_shard, "postings binary"))),
        num_shards,
    )


def search(
    index: ImpactIndex,
    queries_df: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. With ``skip_own``, rows with the query's id are excluded. Shorter
    vectors are zero-padded. Duplicate index rows are ranked separately, while queries are deduplicated by id,
    keeping the minimum vector. An empty index returns no rows. Vectors may have any length, but an error is
    raised if a score that belongs in the result overflows 64 bits.
    """

    def search_shard(
        shard_batch: pa.RecordBatch, query_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        shard = Shard.from_bytes(shard_batch["postings"][0].as_py())
        batch_size = max(1, MAX_ACCUMULATORS // max(shard.vectors.shape))
        for start in range(0, len(query_block), batch_size):
            query_batch = query_block[start : start + batch_size]
            floors = (
                query_batch["floor"]
                .cast(pa.float64(), safe=False)
                .fill_null(-np.inf)
                .to_numpy()
            )
            hits = shard.top(
                query_batch["query_id"].to_numpy(),
                _to_padded_matrix(query_batch["vector"]),
                k,
                skip_own,
                floors,
            )
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in hits], names=HIT_COLUMNS
            )

    unique_queries_df = queries_df.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    query_weight = F.greatest(
        F.lit(1 / block_rows), F.size("vector") / COMPONENTS_PER_GROUP
    )
    hits_df = search_in_waves(
        index.rows, index.shards, unique_queries_df, query_weight, search_shard, k
    )
    score_expr = "coalesce(score, raise_error('A score does not fit 64 bits for query ' || query_id)) AS score"
    return hits_df.selectExpr("query_id", "rank", "key AS vec_id", score_expr)


class Shard(NamedTuple):
    """An index shard: rows sorted by id, and their posting segments ordered by level, highest impact first.

    Segment ``s`` contributes the signed ``impacts[s]`` in ``dimensions[s]`` to the ``rows`` between its
    ``segment_bounds``. ``unread[level]`` is each row's residual norm after processing postings up to that level,
    including rounding error. Impacts and norms (``lengths``) are relative to ``unit``, the largest component magnitude.
    """

    ids: np.ndarray
    vectors: np.ndarray
    unit: np.ndarray
    lengths: np.ndarray
    level_bounds: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    segment_bounds: np.ndarray
    rows: np.ndarray
    unread: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Shard:
        row, dimension = np.nonzero(vectors)
        values = vectors[row, dimension].astype(np.float64)
        unit = np.abs(values).max(initial=1)
        values /= unit
        level = np.minimum(
            np.log(np.abs(values)) / np.log(LEVEL_RATIO), LEVELS - 1
        ).astype(np.int64)
        impact = np.copysign(LEVEL_RATIO ** (level + 0.5), values)

        def sum_by_level_and_row(squares: np.ndarray) -> np.ndarray:
            return np.bincount(
                level * len(ids) + row, squares, (LEVELS + 1) * len(ids)
            ).reshape(-1, len(ids))

        squared_errors = sum_by_level_and_row((values - impact) ** 2).cumsum(0)[:-1]
        remaining_squares = sum_by_level_and_row(values**2)[::-1].cumsum(0)[::-1]
        norms = np.sqrt(remaining_squares[0])
        residual_norms = np.sqrt(squared_errors + remaining_squares[1:])
        # Safety margin of several times the float32 rounding error of a row's sum.
        tolerance = (
            4
            * np.finfo(np.float32).eps
            * (np.bincount(row, minlength=len(ids)) + 8)
            * (norms + residual_norms[-1])
        )

        segment_keys = (level * vectors.shape[1] + dimension) * 2 + (values < 0)
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(arrays.is_run_start(segment_keys[order]))
        first_postings = order[starts]
        segments = (
            dimension[first_postings],
            impact[first_postings],
            np.append(starts, len(order)),
            _downcast_integers(row[order]),
        )
        level_bounds = np.searchsorted(level[first_postings], np.arange(LEVELS + 1))
        return cls(
            ids,
            vectors,
            unit,
            norms + tolerance,
            level_bounds,
            *segments,
            (residual_norms + tolerance).astype(np.float32),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        return cls(*np.load(io.BytesIO(data)).values())

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self)
        return buffer.getvalue()

    def top(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own: bool,
        floors: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, row id and exact score of each query's top ``k`` rows in this shard.

        Rows that score below the query's floor may be omitted. A score below the int64 range is returned as
        ``None``, since rows in other shards may still outrank it. A score above the range raises ``OverflowError``.
        """
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims].astype(np.int64),
            ((0, 0), (0, max(0, num_dims - queries.shape[1]))),
        )
        allowed_mask = (self.ids[:, None] != query_ids) | (not skip_own)
        query_idx, row_idx, _ = self.possible_members(
            queries.astype(np.float64), allowed_mask, k, floors
        )
        scores = self._exact_scores(queries, query_idx, row_idx)
        top_k = np.lexsort((row_idx, -scores, query_idx))[
            arrays.concat_ranges(0, np.bincount(query_idx)) < k
        ]
        hit_query_ids = query_ids[query_idx[top_k]]
        scores = scores[top_k]
        if scores.dtype == object:
            if len(overflow_ids := hit_query_ids[scores >= LONG_LIMIT]):
                raise OverflowError(
                    f"A score does not fit 64 bits for query {overflow_ids[0]}"
                )
            scores[scores < -LONG_LIMIT] = None
        return hit_query_ids, self.ids[row_idx[top_k]], scores

    def possible_members(
        self,
        queries: np.ndarray,
        allowed_mask: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> Candidates:
        """Process postings until each query has few candidates left. ``allowed_mask`` has shape (rows, queries)."""
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        unit_queries = queries / query_norms[:, None]
        floors = floors / (query_norms * self.unit)
        active_queries = np.flatnonzero(floors <= self.lengths.max())
        active_rows = np.arange(len(self.ids))
        floors = np.maximum(floors[active_queries], np.finfo(np.float32).min)
        accumulators = np.where(
            allowed_mask.take(active_queries, axis=1),
            np.float32(0),
            np.float32(-np.inf),
        )
        candidate_pairs = [np.zeros((2, 0), np.int64)]
        num_postings = 0
        for level in range(LEVELS):
            if not len(active_queries):
                break
            num_postings += self._add_level(
                accumulators, level, unit_queries[active_queries], active_rows
            )
            floors = np.maximum(
                floors,
                self._assured(
                    accumulators, unit_queries[active_queries], active_rows, k
                ),
            )
            is_candidate = accumulators + self.unread[
                level, active_rows, None
            ] >= floors.astype(np.float32)
            is_last_level = self.level_bounds[level + 1] == len(self.impacts)
            is_done = (
                np.count_nonzero(is_candidate, axis=0) <= RESCORED_PER_RESULT * k
            ) | is_last_level
            is_row_needed = is_candidate.any(axis=1, where=~is_done)
            # Copying the accumulators costs about as much as processing a level, so only prune rows in bulk.
            if is_done.any() or 2 * np.count_nonzero(is_row_needed) < len(active_rows):
                row_idx, query_idx = np.nonzero(is_candidate[:, is_done])
                candidate_pairs.append(
                    np.stack([active_queries[is_done][query_idx], active_rows[row_idx]])
                )
                active_queries = active_queries[~is_done]
                floors = floors[~is_done]
                active_rows = active_rows[is_row_needed]
                accumulators = accumulators[is_row_needed].compress(~is_done, axis=1)
        return Candidates(*np.concatenate(candidate_pairs, axis=1), num_postings)

    def _add_level(
        self,
        accumulators: np.ndarray,
        level: int,
        unit_queries: np.ndarray,
        active_rows: np.ndarray,
    ) -> int:
        """Accumulate one level's postings for ``active_rows`` and return the number of (posting, query) updates."""
        row_positions = np.full(len(self.ids), -1)
        row_positions[active_rows] = np.arange(len(active_rows))
        weights = np.ascontiguousarray(unit_queries.T, np.float32)
        num_postings = 0
        queries_per_dim = np.count_nonzero(weights, axis=1)
        segments = np.arange(*self.level_bounds[level : level + 2])
        for segment in segments[
            queries_per_dim[self.dimensions[segments]] > 0
        ].tolist():
            positions = row_positions[
                self.rows[
                    self.segment_bounds[segment] : self.segment_bounds[segment + 1]
                ]
            ]
            positions = positions[positions >= 0]
            deltas = float(self.impacts[segment]) * weights[self.dimensions[segment]]
            # A sparse update is only faster when few queries are non-zero in this dimension.
            if 8 * queries_per_dim[self.dimensions[segment]] < len(deltas):
                nonzero_queries = np.flatnonzero(deltas)
                accumulators[positions[:, None], nonzero_queries] += (
                    deltas := deltas[nonzero_queries]
                )
            else:
                accumulators[positions] += deltas
            num_postings += len(positions) * len(deltas)
        return num_postings

    def _assured(
        self,
        accumulators: np.ndarray,
        unit_queries: np.ndarray,
        active_rows: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by rescoring the top row of each of several groups."""
        num_groups = min(4 * k, len(active_rows))
        if num_groups < k:
            return np.full(len(unit_queries), -np.inf)
        group_size = len(active_rows) // num_groups
        top_positions = (
            accumulators[: num_groups * group_size]
            .reshape(num_groups, group_size, -1)
            .argmax(1)
            + group_size * np.arange(num_groups)[:, None]
        )
        rows = active_rows[top_positions]
        scores = (
            np.einsum("qd,gqd->gq", unit_queries, self.vectors[rows]) / self.unit
            - 1e-9 * self.lengths[rows]
        )
        scores[np.isneginf(np.take_along_axis(accumulators, top_positions, axis=0))] = (
            -np.inf
        )
        return np.sort(scores, axis=0)[-k]

    def _exact_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products in int64, falling back to Python integers if a sum could overflow."""
        upper_bounds = (
            np.linalg.norm(queries.astype(np.float64), axis=1)[query_idx]
            * self.lengths[row_idx]
            * self.unit
        )
        dtype = np.int64 if upper_bounds.max(initial=0) < LONG_LIMIT / 2 else object
        scores = np.empty(len(row_idx), dtype)
        batch_size = max(1, MAX_ACCUMULATORS // max(queries.shape[1], 1))
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                queries[query_idx[batch]].astype(dtype)
                * self.vectors[row_idx[batch]].astype(dtype)
            ).sum(1)
        return scores


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix, zero-padding them to the same length."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = _downcast_integers(pc.list_flatten(vectors).to_numpy())
    matrix = np.zeros((len(sizes), sizes.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    return integers.astype(
        np.min_scalar_type(
            min(int(integers.min(initial=0)), ~int(integers.max(initial=0)))
        )
    )
