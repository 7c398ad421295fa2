"""Check that labels of held-out documents do not leak into model training."""

from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlight.llm import jobs
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def relabelled_dir(small_dir, tmp_path_factory):
    """Copy the sample tables, giving each held-out document flipped labels and a dummy language."""
    output_dir = tmp_path_factory.mktemp("relabelled")
    relabel_by_table = {
        "documents": lambda row: {"lang": "xx"},
        "labels": lambda row: {
            "quality": 1 - row["quality"],
            "toxic": 1 - row["toxic"],
        },
    }
    for name, relabel in relabel_by_table.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = [
            row | relabel(row) if crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
            for row in table.to_pylist()
        ]
        assert rows != table.to_pylist()
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job", [jobs.document_quality, jobs.document_languages, jobs.document_toxicity]
)
def test_held_out_labels_do_not_affect_results(spark, small_dir, relabelled_dir, job):
    assert to_multiset(job(spark, relabelled_dir)) == to_multiset(job(spark, small_dir))
