from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_packing import assert_packs_exactly


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Return each stage's output for the sample documents with edge-case rows and conflicting columns added."""
    docs = TableReader(spark, small_dir)["documents"].unionByName(
        make_documents_df(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    outputs = {"input": with_conflicting_columns(docs)}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = pin(stage(spark, [*outputs.values()][-1], small_dir))
    return outputs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_packing_preserve_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes
        for name, df in results.items()
        if name != "packing"
    )


def test_quality_and_toxicity_filters_agree_with_labels(spark, small_dir, results):
    labels = TableReader(spark, small_dir)["labels"].collect()
    high_quality_ids = ids(results["quality"])
    non_toxic_ids = ids(results["toxicity"])
    assert non_toxic_ids <= high_quality_ids and not high_quality_ids.keys() & {
        900,
        901,
        902,
    }
    assert (
        np.mean([(row.doc_id in high_quality_ids) == row.quality for row in labels])
        >= 0.95
    )
    assert (
        np.mean(
            [
                (row.doc_id in non_toxic_ids) != row.toxic
                for row in labels
                if row.doc_id in high_quality_ids
            ]
        )
        >= 0.9
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    clusters = brute_force_clusters(
        results["toxicity"].where("doc_id BETWEEN 0 AND 899").collect(), 5, 0.8
    )
    deduplicated_ids = ids(results["near_duplicates"].where("doc_id BETWEEN 0 AND 899"))
    assert deduplicated_ids == Counter({component for _, _, component, _ in clusters})


def test_mixing_upsamples_documents_and_every_copy_is_packed(results):
    mixed_ids = ids(results["mixing"])
    assert (
        mixed_ids.keys() < ids(results["near_duplicates"]).keys()
        and max(mixed_ids.values()) > 1
    )
    assert_packs_exactly(
        results["packing"].collect(), results["mixing"].collect(), 2048
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, small_dir):
    edge_case_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "is_odd", F.lit(True)
    )
    docs = with_conflicting_columns(
        TableReader(spark, small_dir)["documents"].unionByName(
            edge_case_df, allowMissingColumns=True
        )
    )
    blank_rows = to_multiset(row for row in EDGE_CASE_ROWS if not split_words(row[1]))

    def collect_edge_case_output(stage):
        output_df = stage(spark, docs, small_dir)
        assert output_df.dtypes == docs.dtypes
        return to_multiset(output_df.where("is_odd").select(*edge_case_df.columns[:4]))

    assert (
        blank_rows
        <= collect_edge_case_output(corpus_pipeline.drop_toxic)
        <= to_multiset(EDGE_CASE_ROWS)
    )
    assert collect_edge_case_output(corpus_pipeline.deduplicate) == to_multiset(
        set(EDGE_CASE_ROWS)
    )
    assert (
        to_multiset([EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[4]])
        & (mixed_rows := collect_edge_case_output(corpus_pipeline.mix_sources))
        == {}
    )
    assert mixed_rows and mixed_rows <= to_multiset(EDGE_CASE_ROWS * 3)
    pieces = corpus_pipeline.pack_sequences(spark, docs.where("is_odd"), small_dir)
    assert_packs_exactly(pieces.collect(), edge_case_df.collect(), 2048)


def test_empty_tables_return_no_pieces(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
