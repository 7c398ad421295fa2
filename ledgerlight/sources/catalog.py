"""The column catalog, which defines the tables and the name and type of each column.

The text format has one block per table: the table name on its own line, followed by one
``column type`` line per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.functions.values import (
    UNCHECKED_LENGTH,
    ColumnKind,
    valid_field_pattern,
)
from ledgerlight.operators.frames import create_literal_df
from ledgerlight.operators.ranking import running_max
from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.tables import TableReader

CATALOG_TABLE = "catalog_lines"
CATALOG_FILE = "catalog.txt"
LINE_SCHEMA = "line_no bigint, line_text string"
BLOCK_LINES = 256

# Maps non-text declared types to the Spark types they are stored as.
DATA_TYPES = {
    "int": "int",
    "int NOT NULL": "int",
    "date": "date",
    "datetime": "timestamp_ntz",
    "decimal(12,2)": "decimal(12,2)",
}
TEXT_TYPE_PATTERN = r"^(?:var)?char\(([0-9]+)\)$"
KIND_BY_TYPE = {
    "string": ColumnKind.TEXT,
    "int": ColumnKind.INTEGER,
    "date": ColumnKind.DATE,
    "timestamp_ntz": ColumnKind.DATE,
    "decimal(12,2)": ColumnKind.MONEY,
}
# Declared types whose fields never cause a record to be rejected.
UNCHECKED_TYPES = ("char", "datetime", "int NOT NULL")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared_type: str
    data_type: str
    max_length: int | None

    @property
    def kind(self) -> ColumnKind:
        return KIND_BY_TYPE[self.data_type]

    @property
    def free_length(self) -> int:
        """The maximum length at which a field passes type validation regardless of its content."""
        return (
            UNCHECKED_LENGTH
            if self.declared_type.startswith(UNCHECKED_TYPES)
            else self.max_length or 0
        )

    @property
    def pattern(self) -> str:
        return valid_field_pattern(self.kind, self.free_length)

    def widened(self, length: int) -> ColumnSpec:
        if not self.declared_type.startswith("varchar") or length <= self.max_length:
            return self
        return replace(self, declared_type=f"varchar({length})", max_length=length)


@dataclass(frozen=True)
class Catalog:
    """The parsed catalog. It holds only schema metadata, so it is small enough to keep in memory."""

    tables: Mapping[str, list[ColumnSpec]]

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Catalog:
        tables: dict[str, list[ColumnSpec]] = {}
        # The result is collected anyway, so coalesce to one partition to avoid shuffles.
        for row in sorted(parse_catalog(lines.coalesce(1)).collect()):
            column = ColumnSpec(
                row.column_name, row.declared_type, row.data_type, row.max_length
            )
            tables.setdefault(row.table_name, []).append(column)
        return cls(tables)

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"`{column.name}` {column.data_type}" for column in self.tables[table]
            )
        )

    def tables_with(self, column_name: str) -> list[str]:
        return sorted(
            table
            for table, columns in self.tables.items()
            if any(c.name == column_name for c in columns)
        )

    def table_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table, with an array for each column property."""
        rows = [
            (
                table,
                *zip(
                    *(
                        (
                            c.name,
                            c.declared_type,
                            c.kind.value,
                            c.free_length,
                            c.pattern,
                        )
                        for c in columns
                    )
                ),
            )
            for table, columns in self.tables.items()
        ]
        schema = """target string, table_names array<string>, declared_types array<string>,
            kinds array<int>, free_lengths array<int>, patterns array<string>"""
        return create_literal_df(spark, rows, schema)

    def column_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table and column."""
        rows = [
            (t, i, c.name, c.max_length)
            for t, columns in self.tables.items()
            for i, c in enumerate(columns)
        ]
        return create_literal_df(
            spark,
            rows,
            "target string, position int, column_name string, max_length int",
        )

    def lengths(self) -> dict[tuple[str, str], int]:
        return {
            (table, c.name): c.max_length
            for table, columns in self.tables.items()
            for c in columns
            if c.max_length
        }

    def widened(self, lengths: Mapping[tuple[str, str], int]) -> Catalog:
        """Return a copy with each given varchar ``(table, column)`` widened to at least the given length."""
        return Catalog(
            {
                table: [
                    column.widened(lengths.get((table, column.name), 0))
                    for column in columns
                ]
                for table, columns in self.tables.items()
            }
        )

    def to_lines(self, spark: SparkSession) -> DataFrame:
        blocks = (
            "\n".join(
                [
                    table,
                    "pk int primary key",
                    *(f"{c.name} {c.declared_type}" for c in columns),
                ]
            )
            for table, columns in self.tables.items()
        )
        return text_to_lines_df(spark, "\n\n".join(blocks) + "\n\n")


def text_to_lines_df(spark: SparkSession, text: str) -> DataFrame:
    return create_literal_df(spark, enumerate(text.splitlines(), 1), LINE_SCHEMA)


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse catalog lines into one row per column, excluding the surrogate key ``pk``. Unknown types raise an error."""
    entries = (
        lines.selectExpr("line_no", "trim(line_text) AS text")
        .where("text != ''")
        .selectExpr(
            "line_no",
            "substring_index(text, ' ', 1) AS column_name",
            "regexp_extract(text, '^[^ ]+ +(.*)', 1) AS declared_type",
        )
    )
    table_header = F.expr("if(declared_type = '', struct(line_no, column_name), null)")
    columns = (
        running_max(
            entries,
            [],
            F.expr(f"line_no div {BLOCK_LINES}"),
            ["line_no"],
            table_header,
            "heading",
        )
        .withColumn("table_name", F.col("heading.column_name"))
        .where("declared_type != '' AND column_name != 'pk'")
    )
    declared_type = F.col("declared_type")
    type_map = F.create_map(
        *(F.lit(type_name) for pair in DATA_TYPES.items() for type_name in pair)
    )
    error_message = F.format_string(
        "Column %s.%s has the unknown type '%s'",
        "table_name",
        "column_name",
        declared_type,
    )
    data_type = F.coalesce(
        F.when(declared_type.rlike(TEXT_TYPE_PATTERN), "string"),
        type_map[declared_type],
        F.raise_error(error_message),
    )
    return columns.select(
        "table_name",
        (
            F.row_number().over(Window.partitionBy("table_name").orderBy("line_no")) - 1
        ).alias("position"),
        "column_name",
        "declared_type",
        data_type.alias("data_type"),
        F.regexp_extract(declared_type, TEXT_TYPE_PATTERN, 1)
        .try_cast("int")
        .alias("max_length"),
    )


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``catalog_lines`` table in a data directory, falling back to ``catalog.txt``."""
    tables = TableReader(spark, data_dir)
    if CATALOG_TABLE in tables:
        return tables.read_as(CATALOG_TABLE, LINE_SCHEMA)
    return text_to_lines_df(
        spark, HadoopFileSystem(spark, data_dir).read_text(f"{data_dir}/{CATALOG_FILE}")
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_lines(read_catalog_lines(spark, data_dir))
