"""Import dry runs that preview each repair and validation step on the landed files. Nothing is stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.binding import evaluate_once
from ledgerlight.functions.lines import count_fields, join_fields
from ledgerlight.functions.paths import is_data_file, matches_file_name
from ledgerlight.functions.repairs import (
    EXTRA_FIELD_RULES,
    TRAILING_BLANK_RULES,
    RepairRule,
    drop_extra_field,
    drop_trailing_blanks,
)
from ledgerlight.functions.values import (
    ColumnKind,
    date_value,
    normalise_date,
    strip,
    canonical_value_text,
)
from ledgerlight.plans.ingest.knitting import (
    merge_split_records,
    may_have_split_records,
    record_numbering,
    get_unsplit_records,
)
from ledgerlight.plans.ingest.quarantine import LINEAGE_COLUMNS
from ledgerlight.plans.ingest.records import (
    Delivery,
    explode_non_empty_fields,
    read_ingest_batch,
    with_fields,
)
from ledgerlight.sources.catalog import Catalog, read_catalog
from ledgerlight.sources.landing import LATEST, open_landing_source


def find_invalid_fields(records: DataFrame) -> DataFrame:
    """Return one row per field in the validated ``records`` that violates its declared type."""
    return records.selectExpr("*", "explode(failing) AS position").selectExpr(
        "target",
        "filename",
        "line_no",
        "names[position] AS column_name",
        "declared_types[position] AS declared_type",
        f"{strip('fields[position]')} AS field_value",
    )


def profile_columns(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the empty values, values lost in type conversion and distinct values per column of loadable ``records``."""
    canonical_value = F.expr(canonical_value_text("field", "kind")).alias("value")
    value_counts = (
        explode_non_empty_fields(records)
        .groupBy("target", "position", canonical_value)
        .count()
    )
    table_stats = (
        value_counts.groupBy("target", "position")
        .agg(
            F.expr(
                "struct(sum(count) filled, sum(if(value IS NULL, count, 0)) lost, count(value) variety) AS seen"
            )
        )
        .groupBy("target")
        .agg(F.expr("map_from_entries(collect_list(struct(position, seen))) AS seen"))
    )
    return table_stats.join(
        catalog.column_frame(records.sparkSession), "target"
    ).selectExpr(
        "target",
        "column_name",
        "seen[-1].filled AS row_count",
        "seen[-1].filled - coalesce(seen[position].filled, 0) AS empty_count",
        "coalesce(seen[position].lost, 0) AS lost_count",
        "coalesce(seen[position].variety, 0) AS distinct_count",
    )


def _find_repaired_lines(
    spark: SparkSession, data_dir: str, rules: Sequence[RepairRule], repair_sql: str
) -> DataFrame:
    """Return the landed lines that ``repair_sql`` removes fields from, with the original ``fields`` and ``repaired`` result."""
    source = open_landing_source(spark, data_dir).where(
        matches_file_name("filename", *(rule.file for rule in rules))
    )
    lines, stride = source.lines_with_gaps()
    has_extra_fields = " OR ".join(rule.may_show("filename", "size") for rule in rules)
    records = get_unsplit_records(lines).selectExpr(
        "* EXCEPT (line_bytes)", f"{evaluate_once(count_fields('text'))} AS size"
    )
    candidates = with_fields(record_numbering(stride).pick(records, has_extra_fields))
    repaired_df = candidates.selectExpr(
        "*", f"{evaluate_once(repair_sql)} AS repaired"
    ).where("size(repaired) < size")
    return repaired_df.withColumn("record_text", F.expr(join_fields("repaired")))


def knit_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name records that are reassembled after being split across two lines."""
    lines, stride = (
        open_landing_source(spark, data_dir)
        .where(may_have_split_records())
        .lines_with_gaps()
    )
    return (
        merge_split_records(lines, stride=stride)
        .where("knit")
        .selectExpr("filename", "line_no", "text AS record_text")
    )


def repair_extra_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registration records repaired by dropping one extra field, with the rule applied."""
    rule_name = F.coalesce(
        *(
            F.when(matches_file_name("filename", rule.file), rule.rule)
            for rule in EXTRA_FIELD_RULES
        )
    )
    repaired_df = _find_repaired_lines(
        spark, data_dir, EXTRA_FIELD_RULES, drop_extra_field("filename", "fields")
    )
    return repaired_df.select(
        "filename", "line_no", rule_name.alias("rule"), "record_text"
    )


def repair_trailing_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipt and cover-page records repaired by dropping trailing empty fields."""
    expected_width = F.coalesce(
        *(
            F.when(matches_file_name("filename", rule.file), rule.width)
            for rule in TRAILING_BLANK_RULES
        )
    )
    repaired_df = _find_repaired_lines(
        spark,
        data_dir,
        TRAILING_BLANK_RULES,
        drop_trailing_blanks("filename", "fields"),
    )
    has_expected_width = F.size("repaired") == expected_width
    return repaired_df.select(
        "filename",
        "line_no",
        F.expr("size - size(repaired) AS removed"),
        has_expected_width.alias("fits"),
        "record_text",
    )


def repair_blank_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records realigned by dropping empty fields before a surname."""
    source = open_landing_source(spark, data_dir).where(is_data_file("filename"))
    batch = Delivery.landed(source)
    return batch.suspects(batch.repaired, "gaps_closed > 0").selectExpr(
        "filename",
        "line_no",
        "gaps_closed AS removed",
        "size(fields) = width AS fits",
        "text AS record_text",
    )


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-empty date field with its normalized text and parsed date, if valid."""
    batch = read_ingest_batch(spark, data_dir, read_catalog(spark, data_dir))
    date_positions_sql = f"filter(sequence(0, width - 1), i -> kinds[i] = {ColumnKind.DATE.value} AND get(fields, i) != '')"
    date_fields_sql = f"transform({date_positions_sql}, i -> struct(names[i] AS column_name, fields[i] AS field)) AS dates"
    records = with_fields(batch.checked()).selectExpr(
        *LINEAGE_COLUMNS, "reason", date_fields_sql
    )
    return (
        batch.numbering.pick(records, "reason IS NULL OR reason = 'type'")
        .select("filename", "line_no", F.inline_outer("dates"))
        .where("field IS NOT NULL")
        .selectExpr(
            "filename",
            "line_no",
            "column_name",
            f"{normalise_date('field')} AS normalised",
            f"{date_value('field')} AS date_value",
        )
    )


def type_check_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that violates the type or length declared in the catalog."""
    batch = read_ingest_batch(spark, data_dir, read_catalog(spark, data_dir))
    return find_invalid_fields(batch.rejected()).drop("target")


def import_column_profile(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST
) -> DataFrame:
    """Profile every column of a snapshot: empty fields, values lost in type conversion, and distinct values."""
    catalog = read_catalog(spark, data_dir)
    return profile_columns(
        read_ingest_batch(spark, data_dir, catalog, snapshot).loadable(), catalog
    )
