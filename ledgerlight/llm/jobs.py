"""Job entry points that run the corpus operators on a data directory.

The jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). A quarter of the
documents is held out from training, so rows marked ``held_out`` measure model performance on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (
    impact_search,
    language,
    lexical_search,
    line_quality,
    manifest,
    mixing,
    packing,
    quality_rules,
    toxicity,
)
from ledgerlight.llm.fixity import audit_folders
from ledgerlight.llm.jaccard.groups import jaccard_join
from ledgerlight.llm.main_text import extract_main_text
from ledgerlight.llm.simhash import groups as simhash
from ledgerlight.llm.support.training import is_held_out
from ledgerlight.llm.tokens import tokenizer_path
from ledgerlight.operators.frames import repartition_small_input
from ledgerlight.sources.listing import list_directory
from ledgerlight.sources.raw import resolve_uri
from ledgerlight.sources.tables import TableReader

__all__ = [
    "archive_audit",
    "benchmark_matches",
    "dataset_changes",
    "dataset_manifest",
    "document_languages",
    "document_quality",
    "document_toxicity",
    "fingerprint_groups",
    "near_duplicate_groups",
    "nearest_vectors",
    "packed_sequences",
    "page_texts",
    "rule_verdicts",
    "source_mix",
    "term_index",
]

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir)["labels"].where(~is_held_out())


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``packing.pack`` with the standard tokenizer and add a CRC32 checksum of each segment's token ids."""
    segments_df = packing.pack(
        docs_df, tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return segments_df.select(
        *segments_df.columns[:3],
        F.crc32("ids").alias("ids_crc32"),
        *segments_df.columns[3:],
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_input(TableReader(spark, data_dir)[table])


def _select_predictions(
    scored_df: DataFrame, cutoff: float, detail_col: str
) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        detail_col,
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix, assigning weights round-robin by source name."""
    plan_df = mixing.plan_mix(
        _read_table(spark, data_dir, "documents"),
        mixing.round_robin_weights(weights),
        seed=seed,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = line_quality.GOOD_SCORE_THRESHOLD,
) -> DataFrame:
    """Score the quality of each document and report the lines that lower its score."""
    model = line_quality.fit_line_quality(
        TableReader(spark, data_dir)["documents"], load_training_labels(spark, data_dir)
    )
    return _select_predictions(
        line_quality.score_quality(_read_table(spark, data_dir, "documents"), model),
        cutoff,
        "bad_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and its per-language spans."""
    model = language.fit_language_model(
        TableReader(spark, data_dir)["documents"].where(~is_held_out())
    )
    predictions_df = language.identify_languages(
        _read_table(spark, data_dir, "documents"), model
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document segment."""
    segments_df = pack_documents(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return segments_df if with_ids else segments_df.drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles_df = extract_main_text(_read_table(spark, data_dir, "pages"))
    return articles_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256.0,
) -> DataFrame:
    """Find the top k neighbours by inner product for each embedding whose id is a multiple of query-every."""
    vectors_df = impact_search.quantise(
        TableReader(spark, data_dir)["embeddings"], scale
    )
    queries_df = vectors_df.where(F.col("vec_id") % query_every == 0)
    return impact_search.search(impact_search.build_index(vectors_df), queries_df, k)


def rule_verdicts(
    spark: SparkSession, data_dir: str, *, fence: float = quality_rules.FENCE_MULTIPLIER
) -> DataFrame:
    """Compute each document's quality metrics and check them against the rules for its language and source."""
    evaluated_df = quality_rules.evaluate_rules(
        _read_table(spark, data_dir, "documents"), fence=fence
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and count its matches."""
    groups_df = jaccard_join(
        _read_table(spark, data_dir, "documents"), width, threshold
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare WARC archives across replicas, one per subdirectory of the data directory, and locate any corruption."""
    replica_names = sorted(
        entry.base_name
        for entry in list_directory(resolve_uri(spark, data_dir))
        if not entry.is_file
    )
    if not replica_names:
        raise FileNotFoundError(f"There is no replica in {data_dir}.")
    return audit_folders(
        spark, {name: f"{data_dir.rstrip('/')}/{name}" for name in replica_names}
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, *, cutoff: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Score the toxicity of each document and report where its most toxic passage starts."""
    model = toxicity.fit_toxicity(
        TableReader(spark, data_dir)["documents"], load_training_labels(spark, data_dir)
    )
    return _select_predictions(
        toxicity.score_toxicity(_read_table(spark, data_dir, "documents"), model),
        cutoff,
        "worst_word",
    )


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "lang",
    fanout: int = manifest.FANOUT,
) -> DataFrame:
    """Build a Merkle manifest with the dataset root and each document's leaf hash, subroot and inclusion proof."""
    return manifest.build_manifest(
        TableReader(spark, data_dir)["documents"], group=group, fanout=fanout
    )


def dataset_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    recorded: str | None = None,
    trusted_root: str | None = None,
    fanout: int = manifest.FANOUT,
) -> DataFrame:
    """List the documents that were modified, added, duplicated or removed since a manifest was recorded.

    Defaults to the manifest table in the data directory. Given the published root and the fanout used to build it,
    the manifest is verified first and rejected if it has been modified.
    """
    tables = TableReader(spark, data_dir)
    manifest_df = spark.read.parquet(recorded) if recorded else tables["manifest"]
    if (
        trusted_root is not None
        and (root := manifest.recompute_root(manifest_df, fanout))
        != trusted_root.lower()
    ):
        raise ValueError(
            f"With a fanout of {fanout}, the manifest leads to {root} and not to the trusted root."
        )
    return manifest.diff_against_manifest(tables["documents"], manifest_df)


def fingerprint_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = simhash.SHINGLE_WIDTH,
    most_bits: int = simhash.MAX_HAMMING_DISTANCE,
    earlier: Sequence[str] = (),
) -> DataFrame:
    """Compute each document's SimHash fingerprint and group near-duplicates by Hamming distance.

    Stored results from earlier runs are matched by fingerprint, so their texts are not needed. To deduplicate, keep
    the rows marked is_first: one per group not seen in an earlier run.
    """
    seen_df, fingerprint = None, F.col("fingerprint")
    if earlier:
        seen_df = spark.read.parquet(*earlier).withColumn(
            "fingerprint", simhash.from_hex(fingerprint)
        )
    groups_df = simhash.simhash_groups(
        _read_table(spark, data_dir, "documents"), width, most_bits, seen=seen_df
    )
    return groups_df.select(
        "doc_id",
        simhash.to_hex(fingerprint).alias("fingerprint"),
        "component_id",
        "is_first",
    )


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sharded inverted index of the documents, to be stored as Parquet and searched later."""
    return lexical_search.build_index(_read_table(spark, data_dir, "documents")).shards


def benchmark_matches(
    spark: SparkSession, data_dir: str, *, k: int = 10, indexes: Sequence[str] = ()
) -> DataFrame:
    """Retrieve the top k documents by BM25 for each benchmark item, as candidates for test set contamination.

    If stored indexes are given, they are searched as a single corpus instead of the documents.
    """
    queries_df = TableReader(spark, data_dir)["benchmark"].selectExpr(
        "item_id AS query_id", "text"
    )
    if indexes:
        index = lexical_search.open_index(spark, indexes)
    else:
        index = lexical_search.build_index(_read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, queries_df, k).withColumnRenamed(
        "query_id", "item_id"
    )
