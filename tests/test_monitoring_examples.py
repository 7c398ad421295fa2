"""Tests for import and snapshot monitoring reports, using small synthetic inputs and hand-computed expected results."""

from datetime import datetime

from ledgerlight.plans import monitoring
from tests.helpers import to_multiset, write_snapshot_files

FIRST, SECOND = "data_20200101", "data_20200105"


def path(target, snapshot=FIRST):
    return f"data/{snapshot}/DATA/{target}_CD.TSV"


def make_timestamp(hour):
    return datetime(2020, 1, 1, hour)


def test_pending_imports_uses_latest_attempt_only(spark, given):
    recorded_files = [
        ("NEVER", 5),
        ("STOPPED", 5),
        ("SHORT", 3),
        ("SHORT", 5),
        ("DONE", 5),
        ("EMPTY", 0),
    ]
    attempts = [
        ("STOPPED", 5, 1),
        ("STOPPED", 0, 1),
        ("SHORT", 4, 1),
        ("DONE", 5, 2),
        ("DONE", 0, 1),
        ("EMPTY", 0, 1),
    ]
    data_dir = given(
        recorded_files=(
            "pk filename num_lines",
            [
                (pk, path(name), num_lines)
                for pk, (name, num_lines) in enumerate(recorded_files)
            ],
        ),
        file_imports=(
            "pk filename num_read error_count import_dt",
            [
                (pk, path(name), num_read, 0, make_timestamp(hour))
                for pk, (name, num_read, hour) in enumerate(attempts)
            ],
        ),
    )
    assert to_multiset(monitoring.pending_imports(spark, data_dir)) == to_multiset(
        [
            (path("NEVER"), "never", 0, 5, None, None),
            (path("STOPPED"), "stopped", 2, 5, 0, make_timestamp(1)),
            (path("SHORT"), "short", 1, 5, 4, make_timestamp(1)),
        ]
    )


def test_error_rate_above_three_times_baseline_is_flagged_as_spike(spark, given):
    read_and_error_counts = [(101, 10), (1, 0), (101, 30), (101, 61), (10, 9)]
    attempts = [
        (pk, path("T"), *counts, make_timestamp(pk))
        for pk, counts in enumerate(read_and_error_counts)
    ]
    data_dir = given(
        file_imports=("pk filename num_read error_count import_dt", attempts)
    )
    assert to_multiset(
        monitoring.import_error_trend(spark, data_dir).drop("import_dt")
    ) == to_multiset(
        [
            (0, "t", 0.1, None, False),
            (2, "t", 0.3, 0.1, False),
            (3, "t", 0.61, 0.2, True),
            (4, "t", 1.0, 101 / 300, False),
        ]
    )


def test_inventory_changes_are_detected_across_snapshot_date_gaps(spark, given):
    before = [("SAME", 1, 10, "s"), ("GROWN", 2, 20, "g"), ("GONE", 3, 30, "x")]
    after = [
        ("SAME", 9, 90, "superseded"),
        ("SAME", 1, 10, "s"),
        ("GROWN", 5, 26, "h"),
        ("NEW", 1, 1, "n"),
    ]
    rows = [(path(name), *stats) for name, *stats in before] + [
        (path(name, SECOND), *stats) for name, *stats in after
    ]
    rows_with_pk = [(pk, *row) for pk, row in enumerate(rows)]
    data_dir = given(
        recorded_files=("pk filename num_lines num_bytes sha1_digest", rows_with_pk)
    )
    assert to_multiset(
        monitoring.inventory_file_changes(spark, data_dir)
    ) == to_multiset(
        [
            (SECOND, "DATA/SAME_CD.TSV", FIRST, "unchanged", 0, 0),
            (SECOND, "DATA/GROWN_CD.TSV", FIRST, "changed", 3, 6),
            (SECOND, "DATA/GONE_CD.TSV", FIRST, "missing", None, None),
            (SECOND, "DATA/NEW_CD.TSV", FIRST, "new", None, None),
        ]
    )


def test_append_only_check_ignores_line_ending_changes(spark, tmp_path):
    before = {"SAME": "H\n1\n", "MORE": "H\n1", "LESS": "H\n1\n", "EDITED": "H\n1\n2\n"}
    after = {
        "SAME": "H\r\n1",
        "MORE": "H\n1\n2\n",
        "LESS": "",
        "EDITED": "H\n3\n4\n5\n",
        "NEW": "H\n",
    }
    for snapshot, files in ((FIRST, before), (SECOND, after)):
        write_snapshot_files(
            tmp_path,
            snapshot,
            {f"DATA/{target}_CD.TSV": text for target, text in files.items()},
        )
    assert to_multiset(
        monitoring.append_only_check(spark, str(tmp_path))
    ) == to_multiset(
        [
            (path("SAME", SECOND), "unchanged", 2, 2, None),
            (path("MORE", SECOND), "appended", 2, 3, None),
            (path("LESS", SECOND), "truncated", 2, 0, None),
            (path("EDITED", SECOND), "rewritten", 3, 4, 2),
            (path("NEW", SECOND), "new", None, 1, None),
        ]
    )
