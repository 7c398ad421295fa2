"""Forecast daily filing counts from calendar features and known deadlines.

A ridge regression predicts each day's volume relative to the daily average for its year. Predictions are scaled
by the average for the last year before the forecast, so long-term growth does not distort the seasonal pattern.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.sources.code_lists import read_periods
from ledgerlight.sources.scratch import ScratchDirectory
from ledgerlight.sources.tables import TableReader

DEADLINE_WINDOW_DAYS = 14
RIDGE_PENALTY = 0.05


def build_calendar_features(
    periods: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day with its features in ``signals``: weekday, election cycle month and nearby deadlines."""
    day_offsets = periods.sparkSession.range((last_day - first_day).days + 1)
    deadline_features = (
        periods.where("deadline IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(-{DEADLINE_WINDOW_DAYS}, {DEADLINE_WINDOW_DAYS})) AS offset",
        )
        .groupBy(F.date_add("deadline", "offset").alias("filing_date"))
        .agg(
            F.expr(
                "collect_set(format_string('deadline of type %s %+d', period_type, offset)) AS near"
            )
        )
    )
    return (
        day_offsets.select(
            F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("filing_date")
        )
        .join(deadline_features, "filing_date", "left")
        .selectExpr(
            "filing_date",
            """coalesce(near, array()) || array(
                'weekday ' || weekday(filing_date),
                'month of cycle ' || (year(filing_date) % 2 * 12 + month(filing_date))
            ) AS signals""",
        )
    )


def forecast_daily_volume(
    filings: DataFrame,
    periods: DataFrame,
    train_from: date,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` counts from ``first_day`` on, training only on earlier days."""
    daily_counts = filings.groupBy("filing_date").agg(F.count("*").alias("actual"))
    years_back = F.ceil(F.datediff(F.lit(first_day), "filing_date") / 365.25)
    daily_features, baseline = ScratchDirectory(filings.sparkSession).pin_measured(
        build_calendar_features(periods, train_from, last_day)
        .join(daily_counts, "filing_date", "left")
        .fillna(0, ["actual"])
        .withColumn("years_back", years_back)
        .withColumn("level", F.avg("actual").over(Window.partitionBy("years_back"))),
        F.expr("min_by(level, if(years_back > 0 AND level > 0, years_back, null))"),
    )
    forecast_days = daily_features.where("years_back <= 0")
    if baseline is None:
        return forecast_days.selectExpr("filing_date", "actual", "0d AS forecast")

    training_days = daily_features.where("years_back > 0 AND level > 0").withColumn(
        "label", F.expr("actual / level")
    )
    regression = LinearRegression(
        regParam=RIDGE_PENALTY, solver="normal", weightCol="level"
    )
    model = Pipeline(
        stages=[CountVectorizer(inputCol="signals", outputCol="features"), regression]
    ).fit(training_days)
    return model.transform(forecast_days).selectExpr(
        "filing_date", "actual", f"greatest(prediction, 0) * {baseline}d AS forecast"
    )


def forecast_filing_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: date = date(2013, 1, 1),
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2022, 10, 31),
) -> DataFrame:
    """Forecast daily filing counts to help plan ingestion and detect missing data."""
    tables = TableReader(spark, data_dir)
    return forecast_daily_volume(
        tables["filer_filings"], read_periods(tables), train_from, first_day, last_day
    )
