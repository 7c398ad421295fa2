"""Tests for model output on held-out data or injected cases. All people and data corruptions are synthetic."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df
from ledgerlight.plans import identity, models
from ledgerlight.plans.identity.contributors import resolve_identities
from ledgerlight.plans.ingest.records import Delivery
from ledgerlight.plans.models.amendment_risk import predict_amendment_probabilities
from ledgerlight.plans.models.expense_codes import predict_expense_codes
from ledgerlight.plans.models.outliers import (
    FORM_PRIOR_WEIGHT,
    OUTLIER_METRICS,
    rank_outliers,
)
from ledgerlight.plans.models.realignment import realign_records
from ledgerlight.plans.models.volume_forecast import forecast_daily_volume
from ledgerlight.sources.catalog import read_catalog
from ledgerlight.sources.tables import TableReader
from tests.helpers import to_multiset, column, run_spec, write_tables


def test_expense_code_model_beats_majority_class_baseline(spark, medium_dir):
    columns, rows = run_spec("current_expn", medium_dir)
    codes = [(row[0], row[columns.index("expn_code")]) for row in rows]
    training_counts = Counter(
        code for filing_id, code in codes if code is not None and filing_id % 5
    )
    predictions = models.predict_expense_code(spark, medium_dir).collect()
    assert len(predictions) == len(rows) - training_counts.total() and {
        row.predicted_code for row in predictions
    } <= set(training_counts)
    labelled_rows = [row for row in predictions if row.expn_code is not None]
    baseline_accuracy = np.mean(
        [row.expn_code == training_counts.most_common(1)[0][0] for row in labelled_rows]
    )
    assert (
        np.mean([row.expn_code == row.predicted_code for row in labelled_rows])
        >= baseline_accuracy + 0.4
    )


def test_held_out_codes_do_not_leak(spark, odd_dir):
    payments_df = TableReader(spark, odd_dir)["expn"].dropna(subset="filing_id")
    is_training = F.col("filing_id") % 2 == 0
    masked_df = payments_df.withColumn(
        "expn_code", F.when(is_training, F.col("expn_code")).otherwise("other")
    )
    assert (
        len(
            {
                frozenset(
                    to_multiset(
                        predict_expense_codes(df, is_training).drop("expn_code")
                    )
                )
                for df in (payments_df, masked_df)
            }
        )
        == 1
    )
    assert set(
        column(predict_expense_codes(payments_df, F.lit(False)), "predicted_code")
    ) == {None}


def test_training_codes_in_batches_matches_single_model(spark, small_dir):
    payments_df = TableReader(spark, small_dir)["expn"]
    is_training = F.col("filing_id") % 5 != 0
    single_model_df = predict_expense_codes(payments_df, is_training)
    assert len(set(column(single_model_df, "predicted_code"))) > 8
    assert to_multiset(
        predict_expense_codes(payments_df, is_training, codes_per_model=8)
    ) == to_multiset(single_model_df)


def test_amendment_model_meets_minimum_auc(spark, medium_dir):
    rows = models.predict_amendment(spark, medium_dir).collect()
    positive_scores, negative_scores = (
        np.array([row.probability for row in rows if row.amended is label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.62


def test_future_amendments_do_not_leak(spark, odd_dir):
    filings_df = TableReader(spark, odd_dir)["filer_filings"]
    cutoff_date = date(2022, 1, 1)
    predictions_df = predict_amendment_probabilities(filings_df, cutoff_date)
    is_held_out_amendment = F.col("filing_id").isin(
        column(predictions_df, "filing_id")
    ) & (F.col("filing_sequence") > 0)
    masked_predictions_df = predict_amendment_probabilities(
        filings_df.where(~is_held_out_amendment.eqNullSafe(True)), cutoff_date
    )
    assert to_multiset(masked_predictions_df.drop("amended")) == to_multiset(
        predictions_df.drop("amended")
    )
    assert all(
        0 < probability < 1 for probability in column(predictions_df, "probability")
    )


def test_forecast_beats_prior_year_mean_without_leakage(spark, medium_dir):
    filings_df, periods_df = TableReader(spark, medium_dir).read(
        "filer_filings", "filing_period"
    )
    forecast_df = models.forecast_filing_volume(spark, medium_dir).orderBy(
        "filing_date"
    )
    actual, forecast = (
        np.array(column(forecast_df, name)) for name in ("actual", "forecast")
    )
    prior_year_mean = filings_df.where("year(filing_date) = 2021").count() / 365
    assert len(actual) == 304 and np.linalg.norm(
        forecast - actual
    ) <= 0.7 * np.linalg.norm(prior_year_mean - actual)

    history_df = filings_df.where("year(filing_date) < 2022")
    history_only_forecast_df = forecast_daily_volume(
        history_df, periods_df, date(2013, 1, 1), date(2022, 1, 1), date(2022, 10, 31)
    )
    assert column(
        history_only_forecast_df.orderBy("filing_date"), "forecast"
    ) == pytest.approx(list(forecast))


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    rows = np.array(
        [row[1:] for row in models.filer_segments(spark, medium_dir).collect()]
    )
    features = rows[:, :4] / rows[:, :4].std(axis=0)
    segments = rows[:, 4]
    within_variance = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).mean()
        for segment in range(5)
    )
    assert within_variance <= 0.4 * features.var(axis=0).sum()


def test_injected_outliers_rank_first_with_expected_reason(spark):
    rng = Random(1)
    inliers = [
        (
            f"filer {n % 10}",
            n,
            "F460",
            0,
            rng.randint(-9, 0),
            Decimal(10 ** (3 + n % 10 // 3) + n),
            0.0,
        )
        for n in range(400)
    ]
    injected_rows = [
        ("filer 0", 901, "F460", 0, -2, Decimal(10**6), 0.0),
        ("filer 1", 902, "F460", 0, 400, Decimal(1000), 0.0),
        ("filer 2", 903, "F460", 6, -2, Decimal(1000), 0.0),
        ("lone", 904, None, 0, None, None, None),
    ]
    schema = """filer_id string, filing_id long, form_id string, amendments int, days_late int,
        amounts_sum decimal(22,2), unreconciled_share double"""
    ranked = (
        rank_outliers(create_literal_df(spark, inliers + injected_rows, schema))
        .orderBy("position")
        .collect()
    )
    assert {row.filing_id: row.reason for row in ranked[:3]} == {
        901: "money",
        902: "timing",
        903: "amendments",
    }
    assert [row.position for row in ranked] == list(range(1, 405)) and ranked[
        -1
    ].reason is None

    scaled_amounts = {
        row.filing_id: np.arcsinh(float(row.amounts_sum) / 100) for row in ranked[:-1]
    }
    for row in ranked[:-1]:
        filer_amounts = [
            scaled_amounts[other.filing_id]
            for other in ranked
            if other.filer_id == row.filer_id and other is not row
        ]
        values = np.array([*filer_amounts, *scaled_amounts.values()])
        weights = [1] * len(filer_amounts) + [
            FORM_PRIOR_WEIGHT / len(scaled_amounts)
        ] * len(scaled_amounts)
        mean = np.average(values, weights=weights)
        stddev = max(
            np.average((values - mean) ** 2, weights=weights) ** 0.5,
            OUTLIER_METRICS["money"].least_spread,
        )
        assert row.money_z == pytest.approx(
            (scaled_amounts[row.filing_id] - mean) / stddev, abs=1e-4
        )


def test_drop_to_zero_amount_ranks_first_and_invalid_date_is_not_scored_as_early(
    spark, small_dir, tmp_path
):
    deadline = date(2020, 7, 31)
    filings = [
        (str(filing_id % 5), filing_id, 1, "F460", 0, deadline)
        for filing_id in range(1, 100)
    ]
    filings += [
        ("1", 100, 1, "F460", 0, date(1901, 1, 1)),
        ("1", 101, 1, "F410", 0, deadline),
    ]
    data_dir = write_tables(
        tmp_path,
        small_dir,
        filer_filings=(
            "filer_id filing_id period_id form_id filing_sequence filing_date",
            filings,
        ),
        filing_period=("period_id deadline", [(1, deadline)]),
        rcpt=(
            "filing_id amount",
            [
                (filing_id, 90_000 + filing_id)
                for filing_id in range(1, 101)
                if filing_id != 50
            ],
        ),
        expn=("", []),
        smry=("", []),
    )
    first, second, *others = (
        models.unusual_filings(spark, data_dir).orderBy("position").collect()
    )
    assert [(row.filing_id, row.reason) for row in (first, second)] == [
        (50, "money"),
        (100, "impossible_date"),
    ]
    assert second.timing_z == 0 and all(row.score < 1 for row in others)


def test_corrupted_records_are_realigned(spark, medium_dir):
    rng = Random(2)
    catalog = read_catalog(spark, medium_dir)
    lines_df = TableReader(spark, medium_dir)["dump_lines"].where(
        "filename = 'data/data_20221126/DATA/RCPT_CD.TSV'"
    )
    rows, originals, truncated_line_nos = [], {}, []
    for line in sorted(lines_df.drop("modified_at").collect()):
        fields = line.line_bytes.rstrip(b"\r\n").split(b"\t")
        if line.line_no % 8 == 0 and len(fields) == 63 and line.line_bytes.isascii():
            originals[line.line_no] = b"\t".join(fields).decode()
            corruption = rng.choice(["gain", "lose", "tab"])
            if corruption == "tab" and b" " in fields[14].strip():
                fields[14:15] = fields[14].split(b" ", 1)
            elif corruption == "lose":
                fields.remove(b"")
            else:
                fields.insert(rng.randrange(1, 6), b"")
        elif line.line_no % 50 == 3:
            fields, truncated_line_nos = fields[:15], [
                *truncated_line_nos,
                line.line_no,
            ]
        rows.append((line.filename, line.line_no, b"\t".join(fields)))

    corrupted_df = create_literal_df(
        spark, rows, "filename string, line_no long, line_bytes binary"
    )
    proposals_by_line = {
        row.line_no: row
        for row in realign_records(
            Delivery.of(corrupted_df, catalog), catalog
        ).collect()
    }
    assert not any(
        proposals_by_line[line_no].recommended for line_no in truncated_line_nos
    )
    proposals = [
        row for line_no, row in proposals_by_line.items() if line_no in originals
    ]
    matches = [row.record_text == originals[row.line_no] for row in proposals]
    recommended_matches = [
        is_match for row, is_match in zip(proposals, matches) if row.recommended
    ]
    assert len(proposals) > 80 and np.mean(matches) >= 0.9
    assert len(recommended_matches) > 50 and np.mean(recommended_matches) >= 0.97


def test_identity_resolution_handles_typos_and_address_and_employer_changes(spark):
    receipts = [
        ("a", "Fairweather", "Morgan", None, "11111", "Mill", None),
        ("a", "FAIRWETHER ", "morgan", None, "11111-2222", None, None),
        ("a", "Fairweather", "Morgan", None, "22222", "MILL.", None),
        ("a", "Fairweather", "Morgan", None, "22222", "Forge", None),
        ("a", "Fairweather", "Morgan", "Jr.", "11111", "Mill", None),
        ("son", "Oakhollow", "Sam", "Jr.", "11111", None, None),
        ("either", "Oakhollow", "Sam", None, "11111", "Mill", None),
        ("father", "Oakhollow", "Sam", "SR", "22222", "Mill", None),
        ("filer", "Good Government", None, None, "66666", None, "7"),
        ("next filer", "Good Government", None, None, "66666", None, "8"),
        ("namesake", "Fairweather", "Morgan", None, "33333", "Retired", None),
        ("other namesake", "Fairweather", "Morgan", None, "44444", "Retired", None),
        ("short", "Ng", "Al", None, "11111", None, None),
        ("other short", "Ng", "Ali", None, "11111", None, None),
        ("filer", "Friends of Parks 2020", None, None, "11111", None, " 7"),
        ("filer", "Park Friends", None, None, "55555", None, None),
        ("filer", None, None, None, None, None, "7"),
        ("next filer", "Friends of Parks 2022", None, None, "11111", None, "8"),
        ("nobody", " ", None, None, "11111", None, None),
    ]
    columns = [
        "ctrib_naml",
        "ctrib_namf",
        "ctrib_nams",
        "ctrib_zip4",
        "ctrib_emp",
        "cmte_id",
    ]
    receipts_df = create_literal_df(
        spark, receipts, ", ".join(f"{name} string" for name in ["line_item", *columns])
    )
    receipts_df = receipts_df.selectExpr(
        "*",
        "1 filing_id",
        "0 amend_id",
        "string(null) ctrib_city",
        "string(null) ctrib_occ",
    )
    filers = [("7", "Park Friends", None), ("8", "Friends of Parks 2022", None)]
    resolved_df = resolve_identities(
        receipts_df,
        create_literal_df(spark, filers, "filer_id string, naml string, namf string"),
    )

    labels_by_identity = defaultdict(list)
    for row in resolved_df.collect():
        labels_by_identity[row.identity_id].append(row.line_item)
    expected_sizes = Counter(receipt[0] for receipt in receipts)
    assert sorted(labels_by_identity.values()) == sorted(
        [label] * size for label, size in expected_sizes.items()
    )
    assert labels_by_identity[None] == ["nobody"]
    assert set(column(resolved_df.where("ambiguous"), "line_item")) == {"either"}
    assert set(
        column(resolved_df.where("line_item = 'filer'"), "identity_filer_id")
    ) == {"7"}


def test_identity_resolution_pairwise_precision_and_recall_on_noisy_data(spark):
    rng = Random(3)
    surnames, first_names = (
        ["".join(rng.choices("aeioulmnrstk", k=7)) for _ in range(n)] for n in (60, 12)
    )
    receipts = []
    for person_id in range(400):
        surname = rng.choice(surnames)
        first_name = rng.choice(first_names)
        zip_codes = [str(rng.randrange(10_000, 10_200)) for _ in range(2)]
        employers = [f"firm {rng.randrange(300)}" for _ in range(2)]
        for receipt_index in range(10):
            typo_index = rng.randrange(7)
            noisy_surname = rng.choice(
                [surname] * 8
                + [surname.upper(), surname[:typo_index] + surname[typo_index + 1 :]]
            )
            nullable_fields = (
                value if rng.random() < 0.9 else None
                for value in (
                    zip_codes[receipt_index > 2],
                    employers[receipt_index > 6],
                )
            )
            receipts.append((person_id, noisy_surname, first_name, *nullable_fields))
    schema = "line_item int, ctrib_naml string, ctrib_namf string, ctrib_zip4 string, ctrib_emp string"
    null_columns = (
        f"string(null) AS {name}"
        for name in ("ctrib_nams", "ctrib_city", "ctrib_occ", "cmte_id")
    )
    receipts_df = create_literal_df(spark, receipts, schema).selectExpr(
        "*", "1 AS filing_id", "0 AS amend_id", *null_columns
    )
    rows = resolve_identities(
        receipts_df,
        create_literal_df(spark, [], "filer_id string, naml string, namf string"),
    ).collect()

    def count_matching_pairs(*columns):
        return sum(
            comb(size, 2)
            for size in Counter(
                tuple(row[name] for name in columns) for row in rows
            ).values()
        )

    true_positives = count_matching_pairs("line_item", "identity_id")
    assert true_positives >= 0.97 * count_matching_pairs(
        "identity_id"
    ) and true_positives >= 0.9 * count_matching_pairs("line_item")


@pytest.mark.parametrize(
    "job",
    [
        models.filer_segments,
        models.forecast_filing_volume,
        models.unusual_filings,
        models.realign_rejected_records,
        identity.resolve_contributor_identities,
    ],
)
def test_models_return_finite_values_on_edge_case_data(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert rows and all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
