"""Cutting the corpus into islands, between which there provably is no link.

Unrelated texts are all at a Jaccard distance of about 1 from each other and from any pivot, so pivots
cannot tell them apart. A pigeonhole argument can. Order all shingles from the rarest on. Two sets that
link must share one of the first ``size - ceil(threshold * size) + 1`` shingles of each. A set whose first
shingles occur nowhere else links with nothing, and the others fall into islands of sets that are
connected by first shingles. This only separates; it never decides that two sets link.

The frequencies are exact and cover all documents. Each batch of documents asks for those of its distinct
shingles, so a shingle in every document costs its counting task one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.jaccard.shingles import ShingleSets
from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import MEGABYTE, chunks
from ledgerlight.llm.support.words import (
    to_binary_array,
    flatten_bytes,
    dictionary_encode,
)
from ledgerlight.operators.frames import get_shuffle_partitions
from ledgerlight.operators.graph import connected_components
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import ScratchDirectory

BATCH_BYTES = 6 * MEGABYTE
TEXT_BYTES_PER_BUCKET = 8 * MEGABYTE
NEW_KEY_FLAG = np.uint16(1 << 15)

DOCUMENT_STRUCT = pa.struct(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
    }
)
SUMMARY_SCHEMA = pa.schema([*DOCUMENT_STRUCT, ("first_shingles", pa.list_(pa.int64()))])
# A batch sends one question to each bucket: the low 32 bits of its shingles there, and how often it has each.
# The answer replaces the counts by ranks of rarity, 0 for a shingle found once, and drops the keys of those.
# The batch's documents and the holders of its keys ride along unread, an equal share with each question.
MESSAGE_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "holders": pa.binary(),
        "documents": pa.list_(DOCUMENT_STRUCT),
    }
)


def summarise_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """For each row's identity and ``text``: its set's ``digest`` and size, and its shared ``first_shingles``.

    Of the equal sets in a batch, only one lists its first shingles.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        text_bytes // TEXT_BYTES_PER_BUCKET,
    )
    tasks = min(buckets, get_shuffle_partitions(texts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], BATCH_BYTES)
        )
        for number, part in enumerate(parts, TaskContext.get().partitionId() << 32):
            yield _build_requests(number, part, width, buckets)

    def conclude(answers: pa.Table) -> pa.Table:
        return _build_summaries(answers, threshold)

    message = from_arrow_schema(MESSAGE_SCHEMA)
    # Sorted, so that a task that is run again cuts the same batches.
    questions = texts.sortWithinPartitions("row_key", "doc_id").mapInArrow(ask, message)
    answers = (
        questions.repartitionById(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_responses, message)
    )
    return answers.groupBy("batch").applyInArrow(
        conclude, from_arrow_schema(SUMMARY_SCHEMA)
    )


def build_prefix_index(summaries: DataFrame) -> DataFrame:
    """Each set, as a hash of its digest called ``node``, beside each ``shingle`` among its shared first ones."""
    return summaries.select(
        F.xxhash64("digest").alias("node"), F.explode("first_shingles").alias("shingle")
    )


def find_candidate_components(holders: DataFrame) -> DataFrame:
    """The ``island`` of each ``node`` that shares a first shingle with another."""
    shared = holders.groupBy("shingle").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    neighbours = lookup_join(holders, shared.where("least < greatest"), ["shingle"])
    return connected_components(neighbours.selectExpr("node AS a", "least AS b")).toDF(
        "node", "island"
    )


def split_sparse_regions(
    members: DataFrame, holders: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Replace regions that are only loosely connected, as by reused paragraphs, with many small ones.

    The members of a region that hold one first shingle form a *circle*. Each home member moves to the new region of
    its largest circle, and all members of its other circles follow as guests, so it still meets all its links.
    """
    member = ["region", "digest"]
    circle = ["region", "circle"]
    held = members.select(*member, "home", F.xxhash64("digest").alias("node")).join(
        holders.distinct(), "node"
    )
    # Shingles with the same holders, such as those of one paragraph, make a single circle.
    named = F.struct(F.count("*").alias("size"), F.bit_xor("node").alias("name")).alias(
        "circle"
    )
    circles = held.groupBy("region", "shingle").agg(named).where("circle.size > 1")
    held = scratch.pin(
        lookup_join(held, circles, ["region", "shingle"])
        .select(*member, "home", "circle")
        .distinct()
    )

    homes = held.where("home").groupBy(*member).agg(F.max("circle").alias("host"))
    invitations = held.join(homes, member).select(*circle, "host").distinct()
    guests = lookup_join(held, invitations, circle).select(
        *member, "host", F.lit(False).alias("home")
    )
    invited = guests.union(homes.withColumn("home", F.lit(True)))
    placed = invited.groupBy(*member, "host").agg(F.max("home").alias("home"))
    moved = lookup_join(placed, members.drop("home").hint("merge"), member)
    return moved.withColumn("region", F.xxhash64("region", "host")).select(
        *members.columns
    )


def _build_requests(
    number: int, batch: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    texts = batch["text"]
    sets = ShingleSets.joined(
        [
            ShingleSets.of_texts(texts[chunk], width)
            for chunk in chunks(texts, MEGABYTE // 2)
        ]
    )
    digests = sets.digests()
    columns = [batch["doc_id"], batch["row_key"], digests, sets.sizes]
    documents = pa.StructArray.from_arrays(columns, fields=list(DOCUMENT_STRUCT))

    originals = np.flatnonzero(
        ~arrays.duplicate_mask(dictionary_encode(digests.fill_null(b""))[0])
    )
    sets = sets.take(originals)
    # The high half of a hash chooses its bucket and is replaced by it.
    keys = ((sets.values >> 32) * np.uint64(buckets) >> 32 << 32) | sets.values.astype(
        np.uint32
    )
    order = np.argsort(keys)
    keys = keys[order]
    holders = np.repeat(originals.astype(np.uint16), sets.sizes)[order]
    starts = np.flatnonzero(arrays.is_run_start(keys))
    holders[starts] |= NEW_KEY_FLAG
    counts = np.minimum(np.diff(starts, append=len(keys)), 255).astype(np.uint8)
    bucket, sizes = (
        np.unique(keys[starts] >> 32, return_counts=True)
        if len(keys)
        else np.zeros((2, 1), int)
    )

    def equal_shares(count: int) -> np.ndarray:
        return np.arange(len(bucket) + 1) * count // len(bucket)

    columns = {
        "batch": np.full(len(bucket), number),
        "bucket": bucket,
        "keys": to_binary_array(keys[starts].astype(np.uint32), sizes),
        "counts": to_binary_array(counts, sizes),
        "holders": to_binary_array(holders, np.diff(equal_shares(len(holders)))),
        "documents": pa.ListArray.from_arrays(equal_shares(len(documents)), documents),
    }
    return pa.record_batch(columns, MESSAGE_SCHEMA)


def _build_responses(questions: pa.Table) -> pa.Table:
    keys, (counts, bounds) = _unpack_binary_column(
        questions, "keys", np.uint32
    ), flatten_bytes(questions["counts"].combine_chunks())
    key = np.unique(keys, return_inverse=True)[1]
    rarity = np.minimum(np.ceil(6 * np.log2(np.bincount(key, counts))), 255).astype(
        np.uint8
    )[key]
    shared = np.array(
        [np.count_nonzero(rarity[start:stop]) for start, stop in pairwise(bounds)]
    )
    answer = {
        "keys": to_binary_array(keys[rarity > 0], shared),
        "counts": to_binary_array(rarity, np.diff(bounds)),
    }
    return pa.table(
        {name: answer.get(name, questions[name]) for name in MESSAGE_SCHEMA.names},
        MESSAGE_SCHEMA,
    )


def _build_summaries(answers: pa.Table, threshold: Fraction) -> pa.Table:
    answers = answers.sort_by("bucket")
    documents = answers["documents"].combine_chunks().flatten()
    holders = _unpack_binary_column(answers, "holders", np.uint16)
    sizes = documents.field("n_shingles").to_numpy()
    rarity = _unpack_binary_column(answers, "counts", np.uint8)
    low_halves, bounds = flatten_bytes(answers["keys"].combine_chunks())
    bucket = np.repeat(
        answers["bucket"].to_numpy().astype(np.int64), np.diff(bounds) // 4
    )
    keys = bucket << 32 | low_halves.view(np.uint32)

    # From here on, only the postings of shared keys, which are in order of key.
    key = np.cumsum(holders >= NEW_KEY_FLAG) - 1
    is_shared = rarity[key] > 0
    key = key[is_shared]
    holder = (holders[is_shared] & ~NEW_KEY_FLAG).astype(np.int64)
    shared = np.bincount(holder, minlength=len(sizes))
    # A set's unshared shingles are its very first, so that only this many places are left for shared ones.
    places = np.maximum(
        shared + sizes * -threshold.numerator // threshold.denominator + (sizes > 0), 0
    )
    rarest_first = np.lexsort((rarity[key], holder))
    first = key[
        rarest_first[arrays.concat_ranges(arrays.sizes_to_offsets(shared)[:-1], places)]
    ]
    listed = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(places), keys[np.cumsum(rarity > 0)[first] - 1]
    )
    return pa.table([*documents.flatten(), listed], schema=SUMMARY_SCHEMA)


def _unpack_binary_column(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(messages[column].combine_chunks())[0].view(dtype)
