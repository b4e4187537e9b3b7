"""Assessments and model runs as records: corrections, differences between runs,
history, counts by period and pages of the sorted sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.functions.text import norm_lower
from troutline.operators.changes import apply_corrections, changed_rows
from troutline.operators.ordered import ordered_rows, range_starts, rows_at
from troutline.plans.crossings import (
    CROSSING_ASSESSMENTS_COLUMNS,
    FILL_LIMIT,
    LENGTH_LIMIT,
    distinct_assessments,
    keyed_assessments,
    score_barriers,
    sheet_phase,
)
from troutline.sources.tables import read_table
from troutline.sources.versions import stored_result


def model_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings added, removed or changed between the two latest runs of the network model."""
    model = read_table(spark, tables_dir, "modelled_crossings")
    runs = [r[0] for r in model.select("model_run_id").distinct().orderBy(F.desc("model_run_id")).limit(2).collect()]
    newest, before = [*runs, None, None][:2]
    new, old = [model.where(F.col("model_run_id") == F.lit(run)).drop("model_run_id") for run in (newest, before)]
    return changed_rows(old, new, "stream_crossing_id")


def usual_corrections(assessments: DataFrame) -> DataFrame:
    """Corrections of slips that submitted forms often hold, as a log.

    1. A length too long for the form is missing its decimal point. 2. So is a
    fill depth. 3. A ford has no length.
    """
    length, fill = F.col("length_or_width_meters"), F.col("fill_depth_meters")
    rules = [
        (length > LENGTH_LIMIT, "length_or_width_meters", length / 10),
        (fill > FILL_LIMIT, "fill_depth_meters", fill / 10),
        (norm_lower("crossing_type") == "ford", "length_or_width_meters", F.lit(None)),
    ]
    entries = [
        F.when(wrong, F.struct(F.lit(i).alias("number"), F.lit(column).alias("column"), value.cast("string").alias("value")))
        for i, (wrong, column, value) in enumerate(rules, start=1)
    ]
    return assessments.select("assessment_id", F.inline(F.array_compact(F.array(*entries))))


def assessment_corrections(spark: SparkSession, tables_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Assessments with a log of single-field corrections applied; the submissions stay as they are.

    ``log`` has ``number, assessment_id, column, value``; without one the usual
    corrections apply.
    """
    submitted = distinct_assessments(spark, tables_dir)
    log = usual_corrections(submitted) if log is None else log
    return apply_corrections(submitted, log, "assessment_id").select(*CROSSING_ASSESSMENTS_COLUMNS)


def crossing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barrier results of every crossing, year by year, and whether they ever changed."""
    scored = score_barriers(keyed_assessments(spark, tables_dir)).where(F.col("site_id").isNotNull())
    entry = F.struct("date_time_start", "assessment_id", "barrier_result")
    known = F.when(F.col("barrier_result") != "Unknown", F.col("barrier_result"))
    years = scored.groupBy("site_id", F.year("date_time_start").alias("year")).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["barrier_result"]).alias("results"),
        F.min(known).alias("low"),
        F.max(known).alias("high"),
    )
    return years.groupBy("site_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "results"))).alias("history"),
        F.coalesce(F.min("low") != F.max("high"), F.lit(False)).alias("changed"),
    )


# Buckets of a crossing sketch, as a power of two: a standard error under 1 %.
SKETCH_BITS = 14


def crossings_by_period(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    """Different crossings assessed in any set of ``years`` (default all), per source and in total.

    Each source and year has one stored sketch of its crossings. Sketches
    merge, so any set of years is answered from them alone, within about 1 %.
    They are built again when the assessments or the crosswalk change.
    """

    def build() -> DataFrame:
        keyed = keyed_assessments(spark, tables_dir).where(F.col("site_id").isNotNull())
        return keyed.groupBy("source", F.year("date_time_start").alias("year")).agg(
            F.hll_sketch_agg("site_id", SKETCH_BITS).alias("crossings")
        )

    sketches = stored_result(spark, tables_dir, "crossing_sketches", ["crossing_assessments", "crossing_ids"], build)
    if years is not None:
        sketches = sketches.where(F.col("year").isin(*years))
    number = F.hll_sketch_estimate(F.hll_union_agg("crossings")).cast("double")
    total = sketches.agg(number.alias("n")).select(F.lit("Total").alias("source"), F.coalesce("n", F.lit(0.0)).alias("n_crossings"))
    return sketches.groupBy("source").agg(number.alias("n_crossings")).unionByName(total)


SHEET_ORDER = ["crossing_type", "continuous_embeddedment_yes_no", "backwatered_yes_no", "crew_members", "date_time_start", "assessment_id"]


def assessment_page(spark: SparkSession, tables_dir: str, first: int = 1, last: int | None = None) -> DataFrame:
    """Positions ``first`` to ``last`` of the sorted assessment sheet, both included.

    The order is stored once per state of the table, in ranges with known
    numbers of rows, so a page reads only the ranges that hold it.
    """

    def build() -> DataFrame:
        order = [sheet_phase().asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in SHEET_ORDER]]
        return ordered_rows(distinct_assessments(spark, tables_dir), order).select("assessment_id", "_row", "_part")

    sheet = stored_result(spark, tables_dir, "sheet_order", ["crossing_assessments"], build, by=("_part",))
    return rows_at(sheet, range_starts(sheet), first, last).select("position", "assessment_id")
