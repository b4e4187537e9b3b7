"""Daily river-flow statistics per gauge station.

Every job runs over all stations at once: the aggregates group by station
(and day of year, month or year), aggregate partially on each task and
shuffle only the partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.operators.ordered import fill_from_next
from troutline.sources.tables import read_table


def distinct_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and day (repeated downloads collapse)."""
    return read_table(spark, tables_dir, "daily_flows").dropDuplicates(["station", "flow_date"])


def valued_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_flows(spark, tables_dir).where(F.col("value").isNotNull())


def daily_flow_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each station's record, gaps filled with the next recorded value.

    ``value_date`` is the day that the value comes from. Days after the last
    value stay null.
    """
    flows = distinct_flows(spark, tables_dir).select("station", "flow_date", "value")
    span = flows.groupBy("station").agg(F.sequence(F.min("flow_date"), F.max("flow_date")).alias("days"))
    days = span.select("station", F.explode("days").alias("flow_date")).join(flows, ["station", "flow_date"], "left")
    days = days.withColumn("value_date", F.when(F.col("value").isNotNull(), F.col("flow_date")))
    return fill_from_next(days, ["value", "value_date"], ["station"], ["flow_date"])


def flow_daily_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day of year: mean, sample sd, extremes, years of record."""
    v = valued_flows(spark, tables_dir).withColumns(
        {"day_of_year": F.dayofyear("flow_date"), "year": F.year("flow_date")}
    )
    span = v.groupBy("station").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    per_day = v.groupBy("station", "day_of_year").agg(
        F.avg("value").alias("mean_flow"),
        F.stddev_samp("value").alias("sd_flow"),
        F.min("value").alias("min_flow"),
        F.max("value").alias("max_flow"),
        F.count_distinct("year").alias("n_years"),
    )
    return per_day.join(span, "station").select(
        "station",
        F.col("day_of_year").cast("int").alias("day_of_year"),
        "mean_flow",
        "sd_flow",
        "min_flow",
        "max_flow",
        "n_years",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def flow_longterm_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term mean discharge per station, with the days and dates it covers."""
    return valued_flows(spark, tables_dir).groupBy("station").agg(
        F.avg("value").alias("mean_flow"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("flow_date").alias("first_date"),
        F.max("flow_date").alias("last_date"),
    )


# Percentile bands reported for each calendar month.
MONTHLY_PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def flow_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean, median, extremes and percentile bands per station.

    Percentiles are exact and interpolate linearly between order statistics.
    """
    v = valued_flows(spark, tables_dir)
    agg = v.groupBy("station", F.month("flow_date").alias("month")).agg(
        F.avg("value").alias("mean_flow"),
        F.percentile("value", MONTHLY_PERCENTILES).alias("p"),
        F.min("value").alias("min_flow"),
        F.max("value").alias("max_flow"),
    )
    p = F.col("p")
    return agg.select(
        "station",
        F.col("month").cast("int").alias("month"),
        "mean_flow",
        p[2].alias("median_flow"),
        "min_flow",
        "max_flow",
        p[0].alias("p05"),
        p[1].alias("p25"),
        p[3].alias("p75"),
        p[4].alias("p95"),
    )


def flow_annual_screening(spark: SparkSession, tables_dir: str, start_year: int = 1990) -> DataFrame:
    """Per station and year: days with data, days missing and flow statistics."""
    f = distinct_flows(spark, tables_dir).withColumn("year", F.year("flow_date")).where(F.col("year") >= start_year)
    agg = f.groupBy("station", "year").agg(
        F.count("value").alias("n_days"),
        F.avg("value").alias("mean_flow"),
        F.min("value").alias("min_flow"),
        F.max("value").alias("max_flow"),
        F.stddev_samp("value").alias("sd_flow"),
    )
    y = F.col("year")
    days_in_year = F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))
    return agg.select(
        "station",
        y.cast("int").alias("year"),
        "n_days",
        (days_in_year - F.col("n_days")).cast("bigint").alias("n_missing"),
        "mean_flow",
        "min_flow",
        "max_flow",
        "sd_flow",
    )


def flow_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th flow percentiles per station.

    Uses a mergeable quantile sketch (``percentile_approx``) with a rank
    error of at most n / ``accuracy``, so memory per station stays bounded
    however long the gauge record is.
    """
    v = valued_flows(spark, tables_dir)
    agg = v.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("station", "n_values", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))
