"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is written
as Parquet to the shared checkpoint directory and read back, so no stage is ever recomputed.

Every stage processes texts of any length without truncation and returns no rows for empty input. All but the last
return full rows: extra columns pass through unchanged, even if their names collide with the stage's working columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import line_quality, mixing, toxicity
from ledgerlight.llm.jaccard.groups import drop_near_duplicates
from ledgerlight.llm.jobs import SOURCE_WEIGHTS, pack_documents, load_training_labels
from ledgerlight.operators.frames import repartition_small_input
from ledgerlight.sources.scratch import ScratchDirectory, scratch_scope
from ledgerlight.sources.tables import TableReader


def _nest_rows_for_scoring(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so that the score cannot overwrite an input column."""
    return repartition_small_input(docs).select("text", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including null and blank texts.

    A score equal to the threshold is kept. Duplicate rows are kept or dropped together, and null ids are allowed.
    Long texts are scored in full, extra columns of any name pass through, and empty input gives empty output.
    """
    model = line_quality.fit_line_quality(docs, load_training_labels(spark, data_dir))
    scored_df = line_quality.score_quality(_nest_rows_for_scoring(docs), model)
    return scored_df.where(F.col("score") >= line_quality.GOOD_SCORE_THRESHOLD).select(
        "document.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage anywhere, regardless of length. Null and empty texts are kept.

    A score equal to the threshold is dropped. Duplicate rows are kept or dropped together, and null ids are allowed.
    Extra columns of any name pass through, and empty input gives empty output.
    """
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    scored_df = toxicity.score_toxicity(_nest_rows_for_scoring(docs), model)
    return scored_df.where(F.col("score") < toxicity.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Texts without words are all kept.

    A similarity equal to the threshold counts as a match. Null ids sort last, and the other columns break ties.
    Long texts are compared in full, extra columns of any name pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including the null source, reaches its target weight.

    Duplicate rows are sampled independently, a null text counts as zero words, and long texts are never split.
    Extra columns of any name pass through, and empty input gives empty output.
    """
    return mixing.mix_corpus(
        repartition_small_input(docs), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and split it into sequence segments. Null text is treated as empty.

    A long text spans several sequences, and ties in curve position are broken by the smaller id. Other columns are
    dropped, and empty input gives empty output.
    """
    return pack_documents(repartition_small_input(docs))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory. Empty input gives empty output."""
    docs = TableReader(spark, sf_dir)["documents"]
    scratch = ScratchDirectory(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = scratch.pin(stage(spark, docs, sf_dir))
    return docs
