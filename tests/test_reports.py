"""Test report ordering, options and output tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlight.plans import filings, money, monitoring, quality
from ledgerlight.plans.filings.overview import publish_page
from tests.helpers import column

DAY = date(2022, 8, 1)


def test_filing_listing_can_be_ordered_by_amount(spark, odd_dir):
    totals = column(
        filings.filing_listing_range(spark, odd_dir, by_amount=True), "amounts_sum"
    )
    assert len(set(totals)) > 1 and totals == sorted(totals, reverse=True)


def test_publish_page_handles_high_cardinality_form_ids(spark, store):
    filings_df = spark.range(10_002).selectExpr(
        "date'2022-01-02' - int(sign(id)) AS filing_date", "'X' || id AS form_id"
    )
    assert (
        publish_page(store, filings_df, None, None).count()
        == store.read("overview_others").count()
        == 10_001
    )


@pytest.mark.parametrize("days", [(date(1950, 1, 1), None), (DAY, DAY)])
def test_front_page_range_is_empty_with_fewer_than_two_filing_days(
    spark, odd_dir, days
):
    assert (
        filings.front_page_range(
            spark, odd_dir, lowest=days[0], highest=days[1]
        ).count()
        == 0
    )


def test_paginated_filer_dossier_matches_unpaginated(spark, odd_dir):
    unpaginated_rows = filings.filer_dossier(spark, odd_dir, filer_ids=["1"]).collect()
    pages = (
        filings.filer_dossier(spark, odd_dir, filer_ids=["1"], page_rows=2)
        .orderBy("page")
        .collect()
    )
    assert unpaginated_rows and max(page.row_count for page in pages) == 2
    for row in unpaginated_rows:
        assert [
            value for page in pages if page[:3] == row[:3] for value in page.cell_values
        ] == row.cell_values


def test_memo_ref_check_writes_memo_references(spark, odd_dir, store):
    result = quality.memo_ref_check(spark, odd_dir, warehouse=store.root).first()
    assert result.target == store.read("memo_refs").count()


def test_snapshot_line_diff_writes_changed_lines_with_content(spark, odd_dir, store):
    changes_df = monitoring.snapshot_line_diff(spark, odd_dir, warehouse=store.root)
    assert (
        store.read("line_changes")
        .where(F.sha1("content") == F.col("line_sha1"))
        .count()
        == changes_df.count()
        > 0
    )


def test_oversized_filer_dossier_raises_and_suggests_pagination(spark, given):
    data_dir = given(
        filer_filings=("filer_id form_id", [("7", "x" * 936)] * 50 + [("8", "F460")])
    )
    with pytest.raises(
        ValueError, match="Filer '7' has 50 rows in filer_filings.*page_rows=20 "
    ):
        filings.filer_dossier(
            spark, data_dir, filer_ids=["7", "8"], largest_list_mb=0.0205
        )
    assert (
        filings.filer_dossier(
            spark, data_dir, filer_ids=["8"], largest_list_mb=0.0205
        ).count()
        > 0
    )
    paginated_df = filings.filer_dossier(
        spark, data_dir, filer_ids=["7"], largest_list_mb=0.0205, page_rows=20
    )
    assert sorted(
        column(paginated_df.where("column_name = 'form_id'"), "row_count")
    ) == [10, 20, 20]
