"""Propose repairs for records with the wrong field count that rule-based repairs cannot fix.

The frequency of each text pattern in each column is estimated from the valid records. A malformed record
is assumed to have shifted at a single position: fields before it align with the header from the left, and
fields after it align from the right. At that position, extra fields are merged into one, or missing fields
are filled with empty strings. The position with the maximum likelihood is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.binding import evaluate_once
from ledgerlight.functions.lines import join_fields
from ledgerlight.operators.frames import get_shuffle_partitions
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import first_per_key
from ledgerlight.plans.ingest.loader import SnapshotLoader
from ledgerlight.plans.ingest.quarantine import read_rejects
from ledgerlight.plans.ingest.records import (
    Delivery,
    explode_non_empty_fields,
    validate_records,
    read_ingest_batch,
    with_fields,
)
from ledgerlight.plans.ingest.rescue import (
    load_recovered_records,
    release_from_quarantine,
    apply_corrections,
)
from ledgerlight.session import run_concurrently
from ledgerlight.sources.catalog import Catalog, read_catalog
from ledgerlight.sources.landing import LATEST
from ledgerlight.sources.scratch import ScratchDirectory, pin

RECORD_KEY = ["filename", "line_no"]
COLUMN_KEY = ["target", "column_name"]
SHIFT_POSITIONS = ("after", "at", "before")
MAX_CODE_LENGTH = 4
# Probability of any specific pattern, given that the column contains a previously unseen one.
UNSEEN_PATTERN_PROBABILITY = 0.001
# Log-likelihood penalty for assuming an extra tab between two non-empty fields.
EXTRA_TAB_PENALTY = 2.0
CONFIDENCE_THRESHOLD = 0.9
# Candidates this far below the best log-likelihood do not affect a confidence rounded to six decimals.
LOG_LIKELIHOOD_CUTOFF = 25


def field_pattern(field: Column) -> Column:
    """Return a field's pattern: digit-masked text and length for short codes, else character classes and log2 length."""
    digits_masked = F.regexp_replace(F.trim(field), "[0-9]+", "9")
    pattern = F.regexp_replace(digits_masked, r"\p{L}[\p{L} .,'&-]*", "a")
    length = F.length(F.trim(field))
    return (
        F.when(field == "", field)
        .when(length <= MAX_CODE_LENGTH, F.concat_ws(":", digits_masked, length))
        .otherwise(F.concat_ws("~", pattern, F.ceil(F.log2(length))))
    )


def count_field_patterns(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the occurrences (``seen``) of each pattern (``shape``) in each column of the valid ``records``."""
    # Values are highly repetitive, so pre-aggregate them before computing their patterns.
    value_counts = (
        explode_non_empty_fields(records).groupBy("target", "position", "field").count()
    )
    pattern_counts = pin(
        value_counts.groupBy(
            "target", "position", field_pattern(F.col("field")).alias("shape")
        ).agg(F.sum("count").alias("seen"))
    )
    catalog_columns = catalog.column_frame(records.sparkSession)
    empty_counts = (
        catalog_columns.join(
            pattern_counts.where("position = -1").selectExpr(
                "target", "seen AS records"
            ),
            "target",
        )
        .join(
            pattern_counts.groupBy("target", "position").agg(
                F.sum("seen").alias("filled")
            ),
            ["target", "position"],
            "left",
        )
        .selectExpr(*COLUMN_KEY, "'' AS shape", "records - coalesce(filled, 0) AS seen")
    )
    return (
        pattern_counts.join(catalog_columns, ["target", "position"])
        .select(*empty_counts.columns)
        .union(empty_counts.where("seen > 0"))
    )


def _score_alignments(malformed: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    """Score each column's value in each record, assuming the shift is ``after``, ``at`` or ``before`` that column.

    Each of the three cases yields an array of log-likelihoods and an array of flags marking unseen patterns.
    """
    alignments = malformed.selectExpr(
        "*", "posexplode(names) AS (position, column_name)"
    ).selectExpr(
        *RECORD_KEY,
        *COLUMN_KEY,
        "position",
        """stack(3,
            'after', get(fields, position),
            'at', concat_ws(' ', array_remove(slice(fields, position + 1, greatest(surplus + 1, 0)), '')),
            'before', get(fields, position + surplus)
        ) AS (slip, field)""",
    )
    with_patterns = alignments.where("field IS NOT NULL").withColumn(
        "shape", field_pattern(F.col("field"))
    )
    column_stats = pattern_counts.groupBy(*COLUMN_KEY).agg(
        F.sum("seen").alias("records"), F.count("*").alias("variety")
    )
    with_counts = lookup_join(
        lookup_join(with_patterns, pattern_counts, [*COLUMN_KEY, "shape"], "left"),
        column_stats,
        COLUMN_KEY,
        "left",
    )
    # Witten-Bell smoothing: the more distinct patterns a column has, the more likely an unseen one is.
    log_likelihood_sql = (
        f"ln((seen + variety * {UNSEEN_PATTERN_PROBABILITY}d) / (records + variety))"
    )
    scores = with_counts.fillna({"seen": 0, "records": 0, "variety": 1}).selectExpr(
        *RECORD_KEY,
        "slip",
        f"struct(position, {log_likelihood_sql} AS likelihood, int(seen = 0) AS unseen) AS fit",
    )
    # Scoring is expensive relative to the data size, so set the partition count explicitly to prevent AQE coalescing.
    by_record = scores.repartition(get_shuffle_partitions(scores), *RECORD_KEY).groupBy(
        *RECORD_KEY
    )
    score_arrays = by_record.agg(
        *(
            F.expr(f"sort_array(collect_list(if(slip = '{s}', fit, null))) AS `{s}`")
            for s in SHIFT_POSITIONS
        )
    )
    return score_arrays.selectExpr(
        *RECORD_KEY,
        *(
            f"`{s}`.{m} AS {s}_{m}"
            for s in SHIFT_POSITIONS
            for m in ("likelihood", "unseen")
        ),
    )


def _generate_repair_candidates(
    malformed: DataFrame, pattern_counts: DataFrame
) -> DataFrame:
    """Return each distinct repaired ``text``, its ``position``, and its likelihood ratio (``odds``) to the best repair."""

    def aligned_scores_sql(metric: str, position: str) -> str:
        return f"""slice(after_{metric}, 1, {position})
            || slice(at_{metric}, {position} + 1, span)
            || slice(reverse(before_{metric}), 1, width - {position} - span)"""

    def array_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0d, (sum, x) -> sum + x)"

    def merged_fields_sql(position: str) -> str:
        return (
            f"array_remove(slice(fields, {position} + 1, greatest(surplus + 1, 0)), '')"
        )

    log_likelihoods_sql = f"""transform(sequence(0, width - span), place ->
        {array_sum_sql(aligned_scores_sql("likelihood", "place"))} - greatest(size({merged_fields_sql("place")}) - 1, 0) * {EXTRA_TAB_PENALTY}d
    )"""
    repaired_fields_sql = f"""slice(fields, 1, position)
        || array_repeat(concat_ws(' ', {merged_fields_sql("position")}), span)
        || slice(fields, position + span + surplus + 1, width)"""
    return (
        malformed.join(_score_alignments(malformed, pattern_counts), RECORD_KEY)
        .selectExpr("*", f"{evaluate_once(log_likelihoods_sql)} AS likelihoods")
        .selectExpr(
            "*",
            "array_max(likelihoods) AS best",
            "posexplode(likelihoods) AS (position, likelihood)",
        )
        .where(f"likelihood > best - {LOG_LIKELIHOOD_CUTOFF}")
        .groupBy(*RECORD_KEY, F.expr(join_fields(repaired_fields_sql)).alias("text"))
        .agg(
            F.expr("min(position) AS position"),
            F.expr(f"min(size({merged_fields_sql('position')})) AS merged"),
            F.expr("max(exp(likelihood - best)) AS odds"),
            F.expr(
                f"max(if(surplus > 0, 1, exp({array_sum_sql('slice(at_likelihood, position + 1, span)')}))) AS intact"
            ),
            F.expr(
                f"min(size(array_remove({aligned_scores_sql('unseen', 'position')}, 0))) AS unseen_fields"
            ),
        )
    )


def propose_repairs(malformed: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    """Return the most likely repair for each ``malformed`` record, given the observed ``pattern_counts``.

    ``confidence`` is the repair's likelihood, normalised over all distinct repairs of the record. ``unseen_fields``
    counts the fields whose pattern was never observed in their column. ``intact`` is the probability that the
    inserted fields were really empty, which is low for a truncated record. A repair is ``recommended`` if it passes
    the type checks, has no unseen fields, and both ``confidence`` and ``intact`` reach ``CONFIDENCE_THRESHOLD``.
    """
    malformed = malformed.selectExpr(
        "*",
        "size(fields) - width AS surplus",
        "greatest(width - size(fields), 1) AS span",
    )
    confidence = F.round(
        F.col("odds") / F.sum("odds").over(Window.partitionBy(*RECORD_KEY)), 6
    )
    candidates = _generate_repair_candidates(malformed, pattern_counts).withColumn(
        "confidence", confidence
    )
    best_repairs = first_per_key(
        candidates, RECORD_KEY, [F.desc("confidence"), "position"]
    )
    validated = validate_records(with_fields(malformed.join(best_repairs, RECORD_KEY)))
    return validated.select(
        *RECORD_KEY,
        F.expr("""CASE
            WHEN merged > 1 THEN 'merge_fields'
            WHEN surplus > 0 THEN 'drop_blanks'
            WHEN size(array_remove(slice(fields, position + 1, width), '')) = 0 THEN 'pad_end'
            ELSE 'insert_blanks'
        END AS repair"""),
        "surplus",
        "position",
        F.expr("names[position] AS column_name"),
        "confidence",
        "unseen_fields",
        F.round("intact", 6).alias("intact"),
        F.expr("reason IS NULL AS passes_checks"),
        F.expr(
            f"reason IS NULL AND unseen_fields = 0 AND least(confidence, intact) >= {CONFIDENCE_THRESHOLD} AS recommended"
        ),
        F.col("text").alias("record_text"),
    )


def realign_records(batch: Delivery, catalog: Catalog) -> DataFrame:
    """Profile the valid records and propose a repair for each record with the wrong field count."""
    columns = [
        *RECORD_KEY,
        "target",
        "fields",
        "names",
        "width",
        "kinds",
        "free_lengths",
    ]
    malformed, pattern_counts = run_concurrently(
        batch.files.sparkSession,
        lambda: pin(batch.rejected().where("reason = 'width'").select(*columns)),
        lambda: pin(count_field_patterns(batch.loadable(), catalog)),
    )
    return propose_repairs(malformed, pattern_counts)


def realign_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column and propose repairs for records with the wrong field count across all snapshots."""
    catalog = read_catalog(spark, data_dir)
    return realign_records(read_ingest_batch(spark, data_dir, catalog), catalog)


def reload_corrected_records(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    snapshot: str = LATEST,
    corrections: str | None = None,
) -> DataFrame:
    """Load corrected versions of quarantined records and report the number recovered per target.

    ``corrections`` is a JSON Lines file or folder with ``filename``, ``line_no`` and ``record_text``, such
    as manually reviewed proposals. If omitted, the recommended realignments are used.
    Records with multiple distinct corrections are left unchanged and counted as ``conflicting``.
    The snapshot is imported first unless it is already in the warehouse.
    """
    loader = SnapshotLoader.open(spark, data_dir, warehouse)
    snapshot = loader.landing.resolve(snapshot)
    files = loader.load(snapshot, resume=True)
    if corrections:
        corrections_df = spark.read.json(
            corrections,
            "filename string, line_no bigint, record_text string",
            mode="FAILFAST",
        )
    else:
        batch = Delivery.landed(loader.landing.data_files(snapshot), loader.catalog)
        corrections_df = realign_records(batch, loader.catalog).where("recommended")
    with ScratchDirectory(spark) as scratch:
        rejects = scratch.pin(
            apply_corrections(
                read_rejects(loader.store, snapshot), corrections_df, files
            )
        )
        staged = load_recovered_records(
            loader.store, loader.catalog, files, rejects, scratch
        )
        release_from_quarantine(loader.store, staged, "correction")
        outcomes = staged.groupBy(
            F.expr("coalesce(loaded_into, rejection.target) AS target")
        ).agg(
            F.count("loaded_into").alias("rescued"),
            F.count("rejection.reason").alias("still_rejected"),
        )
        conflicts = rejects.groupBy("target").agg(
            F.count_if("conflicting").alias("conflicting")
        )
        report = (
            outcomes.join(loader.row_counts(), "target", "left")
            .join(conflicts, "target")
            .fillna(0)
        )
        return pin(report.withColumnRenamed("row_count", "rows_after"))
