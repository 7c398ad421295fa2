from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.sources.scratch import get_scratch_root
from ledgerlight.specs import build_spec_sql

# DuckDB-to-Spark mapping for type names that differ. DuckDB widens sums of integers to 128 bits.
SPARK_TYPES = {
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def make_date(day: int, month: int = 1) -> date:
    return date(2020, month, day)


def _execute_spec(
    spec_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(build_spec_sql(spec_name))
        return [
            (name, str(dtype)) for name, dtype, *_ in result.description
        ], result.fetchall()


def run_spec(spec_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL specs in DuckDB and return its column names and rows."""
    columns, rows = _execute_spec(spec_name, data_dir)
    return [name for name, _ in columns], rows


def assert_matches_spec(
    result_df: DataFrame, spec_name: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that the schema and rows match the SQL spec. Empty results prove nothing, so they need ``may_be_empty``."""
    columns, rows = _execute_spec(spec_name, data_dir)
    assert result_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert to_multiset(result_df) == to_multiset(rows)
    assert rows or may_be_empty


def write_tables(
    output_dir: Path, schema_dir: str, **tables: tuple[str, list[tuple]]
) -> str:
    """Write (column names, rows) tables as Parquet, using the schemas of the matching tables in ``schema_dir``."""
    for table, (column_names, rows) in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{table}.parquet")
        records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def list_scratch_files(spark: SparkSession) -> set[Path]:
    return set(Path(get_scratch_root(spark).removeprefix("file:")).rglob("*.parquet"))


def write_snapshot_files(
    root: Path, snapshot: str, files: Mapping[str, str | bytes]
) -> None:
    """Write files to a snapshot directory. In string content, ``|`` is replaced with a tab."""
    for name, content in files.items():
        path = root / "data" / snapshot / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content
            if isinstance(content, bytes)
            else content.replace("|", "\t").encode()
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
