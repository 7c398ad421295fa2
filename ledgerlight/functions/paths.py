"""Column expressions that parse landed file paths: ``data/<snapshot>/<volume>/<TARGET>_CD.TSV``."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_FILE_SUFFIX = "_CD.TSV"


def extract_snapshot(filename: str | Column) -> Column:
    return F.substring_index(F.substring_index(filename, "/", 2), "/", -1)


def in_snapshot(filename: str | Column, *snapshots: str) -> Column:
    """Check whether a file is in any of the snapshots. Uses a prefix match so Parquet scans can skip the others."""
    return reduce(
        operator.or_,
        (F.startswith(filename, F.lit(f"data/{snapshot}/")) for snapshot in snapshots),
    )


def extract_snapshot_date(filename: str | Column) -> Column:
    """Return the snapshot date, or null if the snapshot name does not contain a valid date."""
    digits = F.regexp_extract(
        extract_snapshot(filename), r"^data_(?!0000)([0-9]{8})\z", 1
    )
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def snapshot_relative_path(filename: str | Column) -> Column:
    """Return the path relative to the snapshot directory, which identifies a file across snapshots."""
    return F.substr(filename, F.length(F.substring_index(filename, "/", 2)) + 2)


def matches_file_name(filename: str | Column, *names: str) -> Column:
    return reduce(
        operator.or_, (F.endswith(filename, F.lit(f"/{name}")) for name in names)
    )


def is_data_file(filename: str | Column) -> Column:
    return F.endswith(filename, F.lit(DATA_FILE_SUFFIX))


def get_target_table(filename: str | Column) -> Column:
    """Return the target table of a data file, or null for other files."""
    basename = F.substring_index(filename, "/", -1)
    return F.when(
        is_data_file(filename),
        F.lower(F.left(basename, F.length(basename) - len(DATA_FILE_SUFFIX))),
    )


def get_inventory_target(filename: str | Column) -> Column:
    """Return the target name recorded by the inventory and the audit. Other TSV files keep their full name."""
    return F.replace(
        F.lower(F.substring_index(filename, "/", -1)),
        F.lit(DATA_FILE_SUFFIX.lower()),
        F.lit(""),
    )


def is_target_selected(
    target: Column, include: Sequence[str] = (), skip: Sequence[str] = ()
) -> Column:
    """Check whether a job should process a target, based on its uppercase file name, e.g. ``RCPT_CD.TSV``.

    ``include`` lists substrings, one of which the name must contain; if given, ``skip`` is ignored.
    ``skip`` lists regular expressions, none of which may match at the start of the name.
    """
    basename = F.concat(F.upper(target), F.lit(DATA_FILE_SUFFIX))
    if include:
        return target.isNotNull() & reduce(
            operator.or_, map(basename.contains, include)
        )
    return reduce(
        operator.and_,
        (~basename.rlike(f"^(?:{pattern})") for pattern in skip),
        target.isNotNull(),
    )
