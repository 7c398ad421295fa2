"""Exact BM25 search over an inverted index, using term-at-a-time evaluation with accumulator pruning.

Query terms are processed rarest first, and each posting adds to its document's accumulator. Once the upper bound
on the remaining terms' contribution is below the k-th best partial score, no document without an accumulator can
reach the top k. No new accumulators are created after that: the long posting lists of frequent terms are only probed
for the remaining candidates, whose scores stay exact (after Moffat and Zobel, "Self-indexing inverted files", 1996).

Each index shard is built from a few megabytes of documents within their input partition, so texts are never shuffled.
Term weights and the average document length are computed over the whole corpus, and scores are integers, so results
do not depend on the sharding.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.support import arrays
from ledgerlight.llm.support.batches import MEGABYTE, chunks, to_valid_utf8
from ledgerlight.llm.support.waves import HIT_COLUMNS, tag_shards, search_in_waves
from ledgerlight.llm.support.words import Words
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.shipping import ship_library

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_TERM_BYTE = np.array([byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)])
SHARD_BYTES = 8 * MEGABYTE
BLOCK_TERMS = 1 << 16

# The postings of ``terms[i]`` are the next ``frequencies[i]`` document ``rows``, ascending, with their ``counts``.
SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "terms": pa.list_(pa.string()),
        "frequencies": pa.list_(pa.int32()),
        "rows": pa.binary(),
        "counts": pa.binary(),
        "n_documents": pa.int64(),
        "n_terms": pa.int64(),
    }
)
INDEX_TOTALS_SQL = (
    "array(count(*), coalesce(sum(n_documents), 0), coalesce(sum(n_terms), 0))"
)


class BM25Params(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation term, scaled by 1000. Uses Python integers to avoid overflow."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


class TermIndex(NamedTuple):
    """A sharded inverted index. ``n_documents`` counts documents with a term, and ``n_terms`` all term occurrences."""

    shards: DataFrame
    n_shards: int
    n_documents: int
    n_terms: int


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> TermIndex:
    """Build a reusable inverted index over the full ``text`` of every row, lower-casing ASCII letters only."""
    ship_library(docs.sparkSession)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_inverted_shard(*batch[chunk].columns)
                for chunk in chunks(batch["text"], shard_bytes)
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    shards = tag_shards(
        texts.mapInArrow(build_shards, from_arrow_schema(SHARD_SCHEMA)).where(
            "n_terms > 0"
        )
    )
    shards, totals = ScratchDirectory(docs.sparkSession).pin_measured(
        shards, F.expr(INDEX_TOTALS_SQL)
    )
    return TermIndex(shards, *totals)


def open_index(spark: SparkSession, paths: Sequence[str]) -> TermIndex:
    """Load the ``shards`` of one or more indexes from Parquet as a single index.

    Shards store raw counts rather than weights or averages. A corpus can therefore be indexed incrementally, and the
    combined shards give the same ranking as a full rebuild.
    """
    shards = spark.read.parquet(*dict.fromkeys(paths))
    return TermIndex(shards, *shards.selectExpr(INDEX_TOTALS_SQL).first()[0])


def search(
    index: TermIndex,
    queries: DataFrame,
    k: int,
    params: BM25Params = BM25Params(),
    *,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A document scores ``weight * (10**9 * count // (1000 * count + damping))`` for each distinct query term. Only
    positive scores are ranked, so a query may have fewer results. Ties are broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms, so such documents and queries never match. Neither documents nor queries are
    truncated. Duplicate documents are ranked separately, while rows that share a ``query_id``, including null, are
    merged into one query with all their terms. Other columns are ignored. Empty inputs return no rows.
    """
    corpus_stats = index.n_documents, index.n_terms

    def search_shard(
        shard: pa.RecordBatch, query_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        length_norms = params.damping(
            shard["lengths"].flatten().to_numpy(), *corpus_stats
        )
        yield ShardSearcher(shard, length_norms).answer(query_block, k)

    query_cost = F.size("terms") / block_terms
    hits = search_in_waves(
        index.shards,
        index.n_shards,
        weight_query_terms(index, queries),
        query_cost,
        search_shard,
        k,
    )
    return hits.selectExpr("query_id", "rank", "key AS doc_id", "score")


def weight_query_terms(index: TermIndex, queries: DataFrame) -> DataFrame:
    """Return each query's indexed ``terms`` that have a positive IDF ``weight``, rarest first."""
    lowercased = F.translate(
        to_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.explode(
        F.array_distinct(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0))
    )
    query_terms = queries.select(
        F.col("query_id").cast("long"), terms.alias("term")
    ).distinct()
    doc_freqs = index.shards.select(
        F.inline(F.arrays_zip("terms", "frequencies"))
    ).toDF("term", "frequency")
    doc_freqs = lookup_join(
        doc_freqs,
        with_join_hint(query_terms.select("term").distinct()),
        ["term"],
        "semi",
    )
    idf = F.floor(
        1000 * F.ln(F.lit(2.0 * index.n_documents + 2) / (2 * F.sum("frequency") + 1))
    )
    weights = doc_freqs.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    rarest_first = F.sort_array(F.collect_list(F.struct("weight", "term")), asc=False)
    return (
        lookup_join(query_terms, weights, ["term"])
        .groupBy("query_id")
        .agg(rarest_first.alias("terms"))
    )


def build_inverted_shard(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one index shard from at most 65,536 documents."""
    words = Words(pc.ascii_lower(texts), IS_TERM_BYTE)
    term_ids, vocabulary = words.numbered()
    postings, counts = np.unique(
        term_ids << 16 | words.text_of_word, return_counts=True
    )
    list_columns = (
        doc_ids,
        words.per_text,
        vocabulary.cast(pa.string()),
        np.bincount(postings >> 16).astype(np.int32),
    )
    binary_columns = postings.astype(np.uint16), counts.astype(
        np.min_scalar_type(counts.max(initial=0))
    )
    return pa.record_batch(
        [
            *(
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in list_columns
            ),
            *([values.tobytes()] for values in binary_columns),
            [np.count_nonzero(words.per_text)],
            [len(term_ids)],
        ],
        schema=SHARD_SCHEMA,
    )


class Postings(NamedTuple):
    """A term's posting list: document ``rows``, their unweighted scores (``impacts``) and the maximum (``ceiling``)."""

    rows: np.ndarray
    impacts: np.ndarray
    ceiling: int


class ShardSearcher:
    """Runs queries against one shard. ``created`` counts new accumulators, and ``updates`` the additions to them."""

    def __init__(self, shard: pa.RecordBatch, length_norms: np.ndarray):
        self._doc_ids = shard["doc_ids"].flatten()
        self._terms = shard["terms"].flatten()
        self._damping = length_norms
        self._tie_order = pc.rank(self._doc_ids).to_numpy()
        self._bounds = arrays.sizes_to_offsets(
            shard["frequencies"].flatten().to_numpy()
        )
        self._rows = np.frombuffer(shard["rows"][0].as_py(), np.uint16)
        count_bytes = shard["counts"][0].as_py()
        self._counts = np.frombuffer(
            count_bytes, f"u{len(count_bytes) // len(self._rows)}"
        )
        # Partial scores by row, used while a query is still creating accumulators; -1 means no accumulator.
        self._partial = np.full(len(length_norms), -1, np.int64)
        self.created = self.updates = 0

    def answer(self, query_block: pa.Table, k: int) -> pa.RecordBatch:
        """Return this shard's top ``k`` documents for each query, excluding scores below the query's ``floor``."""
        query_terms = query_block["terms"].combine_chunks()
        term_ids = (
            pc.index_in(query_terms.flatten().field("term"), self._terms)
            .fill_null(-1)
            .to_numpy()
        )
        in_shard = term_ids >= 0
        query_indices = arrays.segment_ids(query_terms.value_lengths().to_numpy())[
            in_shard
        ]
        weights = query_terms.flatten().field("weight").to_numpy()[in_shard].tolist()
        posting_lists = self._postings(term_ids[in_shard])
        spans = pairwise(
            arrays.sizes_to_offsets(
                np.bincount(query_indices, minlength=len(query_block))
            ).tolist()
        )
        results = [
            self.top(weights[start:stop], posting_lists[start:stop], k, min_score)
            for (start, stop), min_score in zip(
                spans, query_block["floor"].fill_null(1).to_pylist()
            )
        ]
        rows, scores = map(np.concatenate, zip(*results))
        query_ids = (
            query_block["query_id"]
            .combine_chunks()
            .take(arrays.segment_ids([len(top_rows) for top_rows, _ in results]))
        )
        return pa.record_batch(
            [query_ids, self._doc_ids.take(rows), scores], names=HIT_COLUMNS
        )

    def top(
        self, weights: list[int], posting_lists: list[Postings], k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores that reach ``min_score``, processing terms in the given order."""
        max_remaining = sum(
            weight * postings.ceiling
            for weight, postings in zip(weights, posting_lists)
        )
        rows = scores = np.zeros(0, np.int64)
        for weight, postings in zip(weights, posting_lists):
            if max_remaining >= min_score:
                rows, scores = self._add_to_all(rows, scores, weight, postings)
            else:
                is_candidate = scores + max_remaining >= min_score
                if not is_candidate.any():
                    break
                rows = rows[is_candidate]
                scores = scores[is_candidate] + weight * self._impacts_on(
                    rows, postings
                )
            max_remaining -= weight * postings.ceiling
            if len(scores) >= k:
                min_score = max(min_score, int(np.partition(scores, -k)[-k]))
        rows = rows[scores >= min_score]
        scores = scores[scores >= min_score]
        top_k = np.lexsort((self._tie_order[rows], -scores))[:k]
        return rows[top_k], scores[top_k]

    def _add_to_all(
        self, rows: np.ndarray, scores: np.ndarray, weight: int, postings: Postings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate scores over an entire posting list, creating any missing accumulators."""
        accumulators = self._partial
        accumulators[rows] = scores
        previous_scores = accumulators[postings.rows]
        accumulators[postings.rows] = (
            np.maximum(previous_scores, 0) + weight * postings.impacts
        )
        new_rows = postings.rows[previous_scores < 0]
        rows = np.concatenate([rows, new_rows])
        scores, accumulators[rows] = accumulators[rows], -1
        self.created, self.updates = self.created + len(new_rows), self.updates + len(
            previous_scores
        )
        return rows, scores

    def _impacts_on(self, rows: np.ndarray, postings: Postings) -> np.ndarray:
        """Binary-search a posting list for the impact of each candidate row, returning 0 for rows not in it."""
        positions = postings.rows.searchsorted(rows)
        self.updates += len(rows)
        return postings.impacts.take(positions, mode="clip") * (
            postings.rows.take(positions, mode="clip") == rows
        )

    def _postings(self, term_ids: np.ndarray) -> list[Postings]:
        """Return the posting list for each term id. Each list is decoded once, however many queries use it."""
        unique_ids, inverse = np.unique(term_ids, return_inverse=True)
        sizes = self._bounds[unique_ids + 1] - self._bounds[unique_ids]
        positions = arrays.concat_ranges(self._bounds[unique_ids], sizes)
        offsets = arrays.sizes_to_offsets(sizes)
        rows = self._rows[positions].astype(np.int64)
        counts = self._counts[positions].astype(np.int64)
        impacts = 10**9 * counts // (1000 * counts + self._damping[rows])
        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        spans = zip(pairwise(offsets.tolist()), max_impacts)
        posting_lists = [
            Postings(rows[start:stop], impacts[start:stop], max_impact)
            for (start, stop), max_impact in spans
        ]
        return [posting_lists[i] for i in inverse.tolist()]
