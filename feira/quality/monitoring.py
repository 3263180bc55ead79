"""Lightweight monitoring to detect bad loads: source freshness, volume anomalies and column profiling."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.defaults import AS_OF, AS_OF_DAY
from feira.functions.columns import first_match, alias_columns
from feira.functions.numbers import distinct_sketch
from feira.functions.times import (
    DAY,
    SECOND,
    as_instant,
    day_of,
    elapsed,
    parsed_time,
    time_literal,
)
from feira.models.entities import PURCHASED_AT
from feira.operators.calendar import fill_missing_days
from feira.operators.merging import union_all
from feira.sources.schemas import LINE_NO
from feira.sources.tables import read_table

PROFILED_TABLES = (
    "customer_pii",
    "raw_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)

# Daily counts within this many Poisson standard deviations of the baseline are treated as noise.
NOISE_STDDEVS = 4


def read_event_times(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return each row's event time as ``row_time`` (null if unknown) for every source that records one."""
    event_times = {
        "raw_orders": F.col(PURCHASED_AT),
        "order_reviews": parsed_time("review_answer_timestamp"),
        "exchange_rates": F.col("rate_date").cast("timestamp_ntz"),
        "rate_payloads": F.when(F.col("http_status") == 200, F.col("fetched_at")),
    }
    return {
        table: read_table(spark, data_dir, table).select(expr.alias("row_time"))
        for table, expr in event_times.items()
    }


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = AS_OF,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Flag sources with no rows in the ``max_age`` up to ``checked_at``. Future-dated rows do not count as fresh."""
    event_time = F.col("row_time")
    now = time_literal(checked_at)
    freshness_metrics = alias_columns(
        latest=F.max(F.when(event_time <= now, event_time)),
        recent_rows=F.count_if(
            event_time.between(time_literal(checked_at - max_age), now)
        ),
        future_rows=F.count_if(event_time > now),
    )
    source_stats = union_all(
        df.agg(F.lit(table).alias("table_name"), *freshness_metrics)
        for table, df in read_event_times(spark, data_dir).items()
    )
    return source_stats.select(
        "table_name",
        *alias_columns(
            latest_at=as_instant("latest"), age_seconds=elapsed("latest", now, SECOND)
        ),
        "recent_rows",
        "future_rows",
        F.when(F.col("recent_rows") > 0, "pass").otherwise("warn").alias("status"),
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DAY,
    weeks: int = 4,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each source's daily row count with the same-weekday median over the previous ``weeks`` weeks.

    A day is a 'drop' or 'spike' if it deviates by more than ``factor`` and the deviation is statistically
    significant. This detects missing or double-loaded files long after the source looks fresh again. Every day
    before ``as_of`` gets a row, even after a source stops producing data.
    """
    event_dates = union_all(
        df.select(*alias_columns(table_name=F.lit(table), row_date=day_of("row_time")))
        for table, df in read_event_times(spark, data_dir).items()
    )
    daily_counts = (
        event_dates.filter(F.isnotnull("row_date"))
        .groupBy("table_name", "row_date")
        .agg(F.count("*").alias("row_count"))
    )
    # There is one row per source and calendar day, so the window partitions are small.
    weekday_window = (
        Window.partitionBy("table_name", F.weekday("row_date"))
        .orderBy("row_date")
        .rowsBetween(-weeks, -1)
    )
    actual = F.col("row_count")
    baseline = F.col("usual_rows")
    is_significant = F.abs(actual - baseline) > NOISE_STDDEVS * F.sqrt(baseline + 1)
    status_conditions = {
        "no_history": baseline.isNull(),
        "drop": is_significant & (actual * factor < baseline),
        "spike": is_significant & (actual > baseline * factor),
    }
    return (
        fill_missing_days(
            daily_counts,
            "row_date",
            zeros=["row_count"],
            keys=["table_name"],
            until=as_of - DAY,
        )
        .withColumn("usual_rows", F.percentile(actual, 0.5).over(weekday_window))
        .withColumn("verdict", first_match(status_conditions, otherwise="normal"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: exact row and null counts, approximate distinct count and max string length."""
    max_lengths = (
        F.max(F.char_length(name)) if dtype == "string" else F.lit(None)
        for name, dtype in df.dtypes
    )
    summary = df.agg(
        *alias_columns(
            row_count=F.count("*"),
            column_name=F.lit(df.columns),
            filled=F.array(*map(F.count, df.columns)),
            sketch=F.array(*map(distinct_sketch, df.columns)),
            longest=F.array(*max_lengths),
        )
    )
    return summary.select(
        "row_count",
        F.inline(F.arrays_zip("column_name", "filled", "sketch", "longest")),
    ).select(
        "column_name",
        "row_count",
        *alias_columns(
            null_count=F.col("row_count") - F.col("filled"),
            distinct_estimate=F.hll_sketch_estimate("sketch"),
            max_length=F.col("longest").cast("bigint"),
        ),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the large source tables to detect missing values and broken keys after a load."""
    return union_all(
        profile_columns(read_table(spark, data_dir, table).drop(LINE_NO)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in PROFILED_TABLES
    )
