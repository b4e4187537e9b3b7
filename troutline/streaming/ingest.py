"""Incremental ingest of gauge downloads, tag-reader logs and assessment
submissions.

Each job reads its input folder as a file stream, so new files are picked up
as they arrive, and writes through ``foreachBatch`` into a stored table. A
batch is merged by key (an anti-join against what is stored, or an
idempotent upsert of the touched hash buckets), which makes replaying a
batch after a stop harmless: the stream's
checkpoint resumes from the last committed batch and a batch that was
written but not committed adds nothing the second time. Runs use the
``availableNow`` trigger: process everything present, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troutline.functions.text import norm_lower
from troutline.functions.time import parse_dmy_time
from troutline.plans.crossings import add_crossing_keys, crosswalk
from troutline.operators.stage import stage
from troutline.plans.fish import parse_tag_lines
from troutline.sources.tables import SCHEMAS
from troutline.sources.workspace import job_dir, path_exists


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str, max_bytes: int = 64 << 30
) -> DataFrame:
    """Parquet files, or folders of part files, named like ``pattern`` in ``folder``, as a stream.

    A batch takes as many waiting files as fit in ``max_bytes``, at least one,
    so many small downloads cost one merge and a backlog comes in parts.
    """
    # In braces even a plain name is a pattern, which may match a file or a folder.
    path = f"{folder.rstrip('/')}/{{{pattern}}}"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(path)


def _append_new(batch: DataFrame, table: str, keys: list[str], partition_by: str | None = None) -> None:
    """Append the rows whose keys the table lacks. The table is read with the
    batch's schema, or a station named 0812 would come back as a number."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys)
    if path_exists(spark, table):
        stored = spark.read.schema(batch.schema).parquet(table).select(*keys)
        if partition_by:
            # An empty text comes back from a partition's name as null.
            stored = stored.withColumn(partition_by, F.coalesce(partition_by, F.lit("")))
            # Only the partitions this batch touches are read (partition pruning).
            stored = stored.join(rows.select(partition_by).distinct(), partition_by, "left_semi")
        rows = rows.join(stored, keys, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


FLOW_COLUMNS = ["station", "flow_date", "value", "is_estimated"]


def flow_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "daily_flows.parquet"
) -> DataFrame:
    """Append gauge downloads to a daily flow table partitioned by station.

    Stations are trimmed and upper-cased; one row per station and day is
    kept (repeated downloads carry equal values); ``is_estimated`` marks the
    'E' quality flag.
    """
    base = out_dir or job_dir(spark, "flow_ingest", tables_dir)
    table = f"{base}/flows"
    src = file_stream(spark, tables_dir, SCHEMAS["daily_flows"], pattern).select(
        F.upper(F.trim("station")).alias("station"),
        "flow_date",
        "value",
        F.coalesce(norm_lower("symbol") == "e", F.lit(False)).alias("is_estimated"),
    )
    _run(src, f"{base}/_checkpoint", lambda df, _: _append_new(df, table, ["station", "flow_date"], "station"))
    stored = spark.read.schema(src.schema).parquet(table)
    return stored.withColumn("station", F.coalesce("station", F.lit(""))).select(*FLOW_COLUMNS)


TAG_COLUMNS = ["log_name", "line_no", "read_time", "tag_id", "in_year"]


def tag_read_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "tag_reads.parquet"
) -> DataFrame:
    """Parse reader-log lines into dated tag reads keyed by (log, line), stored by log.

    ``in_year`` tells whether the read's year is the year in the log's name;
    lines with another year's date are kept and flagged, not dropped.
    """
    base = out_dir or job_dir(spark, "tag_read_stream", tables_dir)
    table = f"{base}/reads_by_log"
    parsed = parse_tag_lines(file_stream(spark, tables_dir, SCHEMAS["tag_reads"], pattern))
    read_time = parse_dmy_time(F.col("date_text"))
    log_year = F.regexp_extract(F.col("log_name"), r"(\d{4})", 1).try_cast("int")
    src = parsed.select(
        "log_name",
        "line_no",
        read_time.alias("read_time"),
        "tag_id",
        F.coalesce(F.year(read_time) == log_year, F.lit(False)).alias("in_year"),
    )
    _run(src, f"{base}/_checkpoint_by_log", lambda df, _: _append_new(df, table, ["log_name", "line_no"], "log_name"))
    stored = spark.read.schema(src.schema).parquet(table)
    return stored.withColumn("log_name", F.coalesce("log_name", F.lit(""))).select(*TAG_COLUMNS)


STATE_COLUMNS = ["site_id", "assessment_id", "date_time_start", "source", "n_assessments"]
# Hash buckets of the current-state and seen-assessment tables: a batch
# reads and rewrites only the buckets of the crossings it touches.
STATE_BUCKETS = 64


def _bucket(n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("site_id")), F.lit(n)).cast("int")


def merge_current_state(
    batch: DataFrame, xwalk: DataFrame, base: str, batch_id: int, buckets: int = STATE_BUCKETS
) -> None:
    """Merge one batch of submissions into the current-state table by ``site_id``.

    The newest survey wins (ties to the larger assessment id), whenever it
    was submitted; ``n_assessments`` counts distinct assessments seen for
    the crossing, kept in a seen-assessments table so repeats never count
    twice. Both tables are partitioned by a hash bucket of ``site_id``; the
    batch reads only the buckets it touches (their ids, at most
    ``buckets``, filter the scans) and replaces only those (dynamic
    partition overwrite), so a batch costs in proportion to the crossings
    it touches, not to the whole state. The merge is idempotent, so a batch
    replayed after a stop gives the same state.
    """
    spark = batch.sparkSession
    keyed = (
        add_crossing_keys(batch.dropDuplicates(["assessment_id"]), xwalk)
        .where(F.col("site_id").isNotNull())
        .select("site_id", "assessment_id", "date_time_start", "source")
        .withColumn("bucket", _bucket(buckets))
    )
    keyed = stage(keyed, "state-batch")
    touched = [r.bucket for r in keyed.select("bucket").distinct().collect()]
    if not touched:
        return
    in_touched = F.col("bucket").isin(*touched)
    seen_path, state_path = f"{base}/seen", f"{base}/state"
    fresh = keyed.select("bucket", "site_id", "assessment_id").dropDuplicates(["site_id", "assessment_id"])
    if path_exists(spark, seen_path):
        stored = spark.read.parquet(seen_path).where(in_touched).select("site_id", "assessment_id")
        fresh = fresh.join(stored, ["site_id", "assessment_id"], "left_anti")
    fresh.write.mode("append").partitionBy("bucket").parquet(seen_path)
    counts = (
        spark.read.parquet(seen_path)
        .where(in_touched)
        .join(keyed.select("site_id").distinct(), "site_id", "left_semi")
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    candidates = keyed.withColumn("n_assessments", F.lit(None).cast("bigint"))
    if path_exists(spark, state_path):
        candidates = (
            spark.read.parquet(state_path).where(in_touched).select(*STATE_COLUMNS, "bucket").unionByName(candidates)
        )
    best = candidates.groupBy("bucket", "site_id").agg(
        F.max(F.struct("date_time_start", "assessment_id", "source", "n_assessments")).alias("b"),
        F.max("n_assessments").alias("_old_n"),
    )
    merged = best.join(counts, "site_id", "left").select(
        "site_id",
        F.col("b.assessment_id").alias("assessment_id"),
        F.col("b.date_time_start").alias("date_time_start"),
        F.col("b.source").alias("source"),
        F.coalesce(F.col("_n"), F.col("_old_n")).cast("bigint").alias("n_assessments"),
        "bucket",
    )
    # Staged first: the touched buckets are read above and replaced below.
    (
        stage(merged, "state-merge")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(state_path)
    )


def rekey_state(spark: SparkSession, xwalk: DataFrame, base: str, buckets: int = STATE_BUCKETS) -> None:
    """Move stored crossings from their field reference to the official ID
    issued since they were stored, joining what both keys have collected."""
    seen_path, state_path = f"{base}/seen", f"{base}/state"
    if not path_exists(spark, state_path):
        return
    issued = xwalk.select(F.col("external_crossing_reference").alias("site_id"), F.col("stream_crossing_id").alias("_new"))
    stored = spark.read.parquet(state_path)
    if stored.join(issued, "site_id", "left_semi").isEmpty():
        return
    renamed = lambda df: df.join(issued, "site_id", "left").withColumn("site_id", F.coalesce("_new", "site_id")).drop("_new")
    seen = renamed(spark.read.parquet(seen_path)).select("site_id", "assessment_id").distinct()
    seen = stage(seen.withColumn("bucket", _bucket(buckets)), "state-seen")
    newest = F.max(F.struct("date_time_start", "assessment_id", "source")).alias("b")
    state = renamed(stored).groupBy("site_id").agg(newest).join(
        seen.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_assessments")), "site_id"
    )
    state = stage(
        state.select("site_id", "b.assessment_id", "b.date_time_start", "b.source", "n_assessments", _bucket(buckets).alias("bucket")),
        "state-merge",
    )
    for df, path in ((seen, seen_path), (state, state_path)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)


def assessment_current_state(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "crossing_assessments.parquet"
) -> DataFrame:
    """One current row per crossing, upserted as assessment submissions arrive."""
    base = out_dir or job_dir(spark, "assessment_current_state", tables_dir)
    xwalk = crosswalk(spark, tables_dir)
    rekey_state(spark, xwalk, base)
    src = file_stream(spark, tables_dir, SCHEMAS["crossing_assessments"], pattern)
    _run(src, f"{base}/_checkpoint", lambda df, batch_id: merge_current_state(df, xwalk, base, batch_id))
    return spark.read.parquet(f"{base}/state").select(*STATE_COLUMNS)
