"""Tests that approximate jobs match the exact results within their documented error bounds."""

from math import ceil

import pytest

from ledgerlight.plans import identity, money
from tests.helpers import to_multiset, run_spec


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_finds_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    employer_expr = (
        "if(id % 100 < 3, 'large ' || id % 100, 'small ' || id) AS ctrib_emp"
    )
    receipts_df = spark.range(400_000).selectExpr(
        "id % 50 AS filing_id", "0 AS amend_id", employer_expr
    )
    estimated_counts = {
        row.employer: row.receipts
        for row in money.sketches.find_frequent_employers(receipts_df, 0.005).collect()
    }
    assert estimated_counts == pytest.approx(
        {f"large {i}": 4000 for i in range(3)}, abs=400
    )


def test_similar_names_have_high_recall_and_no_false_positives(spark, data_dir):
    exact_pairs = to_multiset(run_spec("all_similar_name_pairs", data_dir)[1])
    approx_pairs = to_multiset(identity.similar_filer_names(spark, data_dir))
    assert (
        exact_pairs
        and approx_pairs <= exact_pairs
        and approx_pairs.total() >= 0.95 * exact_pairs.total()
    )
    assert all(similarity < 1 for _, _, similarity in exact_pairs - approx_pairs)
