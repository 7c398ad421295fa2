"""Top-k search over a sharded index, with the queries partitioned into blocks.

Each task searches one shard for one query block, so its memory use is independent of the number of shards and
blocks. A single shard cannot estimate the global score threshold well, so the search runs in two phases: a sample
of shards (flagged ``scout``) is searched first, and each query's k-th best score among them becomes the lower
bound (``floor``) used to prune the search of the remaining shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join, materialize_and_check_size
from ledgerlight.operators.ranking import top_n_per_key
from ledgerlight.sources.scratch import ScratchDirectory, pin
from ledgerlight.sources.shipping import ship_library

# Takes a shard row and a query block, and yields batches of ``query_id``, ``key`` and ``score``.
ShardSearchFunction = Callable[[pa.RecordBatch, pa.Table], Iterator[pa.RecordBatch]]

HIT_COLUMNS = ("query_id", "key", "score")
TASKS_PER_PROBE = 8


def tag_shards(shards: DataFrame) -> DataFrame:
    """Add the ``shard`` hash and ``scout`` flag required by ``search_in_waves``. The result must be materialized.

    Scout shards are selected by partition, so they are written to separate files and each phase can skip the
    other's files.
    """
    is_scout = F.spark_partition_id() % TASKS_PER_PROBE == 0
    return shards.withColumns(
        {"shard": F.xxhash64(F.monotonically_increasing_id()), "scout": is_scout}
    )


def search_in_waves(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    query_load: Column,
    search_shard: ShardSearchFunction,
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``. Ties go to the smaller ``key``, and nulls sort last.

    ``queries`` has one row per ``query_id``, and ``query_load`` is the fraction of a block that each query occupies.
    ``search_shard`` receives the queries with a ``floor`` column (null if there is no lower bound) and may omit hits
    that score below it.
    """
    if k < 1:
        raise ValueError("A search must ask for one result or more.")
    ship_library(shards.sparkSession)
    queries, total_load = ScratchDirectory(shards.sparkSession).pin_measured(
        queries, F.coalesce(F.ceil(F.sum(query_load)), F.lit(0))
    )
    n_blocks = max(1, int(total_load))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch["queries"]):
                yield from search_shard(
                    batch[row_index : row_index + 1],
                    pa.ipc.open_stream(block.as_py()).read_all(),
                )

    def run_phase(phase_shards: DataFrame, phase_queries: DataFrame) -> DataFrame:
        shard_block_pairs = _join_shards_with_query_blocks(
            phase_shards, n_shards, phase_queries, n_blocks
        )
        return shard_block_pairs.mapInArrow(
            search_partition, ", ".join(f"{name} long" for name in HIT_COLUMNS)
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_n_per_key(
            hits,
            ["query_id"],
            [F.desc_nulls_last("score"), F.asc_nulls_last("key")],
            k,
            "rank",
        )

    initial_hits = pin(
        select_top_k(
            run_phase(
                shards.where("scout"),
                queries.withColumn("floor", F.lit(None).cast("long")),
            )
        )
    )
    thresholds = initial_hits.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    remaining_hits = run_phase(
        shards.where("NOT scout"),
        lookup_join(queries, thresholds, ["query_id"], "left", nulls_match=True),
    )
    return select_top_k(remaining_hits.union(initial_hits.select(*HIT_COLUMNS)))


def _join_shards_with_query_blocks(
    shards: DataFrame, n_shards: int, queries: DataFrame, n_blocks: int
) -> DataFrame:
    """Pair every shard with every block of ``queries``.

    If their total measured size is small, the blocks are broadcast to avoid shuffling the index. A sort-merge join
    is used otherwise, or when broadcasting would queue several blocks on a few shards and leave cores idle.
    """
    bucketed_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    )
    blocks, is_small = materialize_and_check_size(
        bucketed_queries.groupBy("block").applyInArrow(
            _serialise_query_block, "block long, queries binary"
        )
    )
    replicated_shards = shards.withColumn("block", _explode_range(n_blocks))
    if is_small and (
        n_blocks == 1 or n_shards >= shards.sparkSession.sparkContext.defaultParallelism
    ):
        return replicated_shards.join(blocks.hint("broadcast"), "block")
    n_salts = max(1, n_shards)
    salted_shards = replicated_shards.withColumn(
        "lane", F.pmod("shard", F.lit(n_salts))
    )
    return salted_shards.join(
        blocks.withColumn("lane", _explode_range(n_salts)).hint("merge"),
        ["lane", "block"],
    )


def _serialise_query_block(block: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as stream:
        stream.write_table(block.combine_chunks())
    return pa.table(
        {"block": block["block"][:1], "queries": [sink.getvalue().to_pybytes()]}
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
