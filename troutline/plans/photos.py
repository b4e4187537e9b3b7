"""Photo catalogue jobs on the file manifest: parse paths, resolve folders to
crossings, find missing views and duplicates, plan copies and place photos
in site visits. Nothing here moves or deletes files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troutline.functions.time import parse_exif_time
from troutline.operators.joins import left_join_nonnull
from troutline.plans.crossings import crosswalk, keyed_assessments
from troutline.sources.tables import read_table

# Views every crossing should have a photo of, in report order.
REQUIRED_VIEWS = ["upstream", "downstream", "inlet", "outlet", "barrel", "road"]
# Order in which a file name is searched for its view ('downstream' contains
# 'upstream'-like text, so it is checked first).
VIEW_SEARCH_ORDER = ["downstream", "upstream", "inlet", "outlet", "barrel", "road"]
PHOTO_URL = "https://photos.example.org/"
BYTES_PER_MB = 1048576.0


def photo_parts(df: DataFrame) -> DataFrame:
    """Year, folder, file name and name length from ``field_photos/<year>/<folder>/<name>``."""
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return df.withColumns(
        {
            "year": F.get(parts, 1).try_cast("int"),
            "folder": F.get(parts, 2).try_cast("bigint"),
            "photo_name": name,
            "photo_name_length": F.char_length(name).cast("int"),
        }
    )


def resolve_folders(photos: DataFrame, xwalk: DataFrame) -> DataFrame:
    """``official_id``: the crosswalk's ID for a field-reference folder, else the folder."""
    x = xwalk.select(F.col("external_crossing_reference").alias("_ref"), F.col("stream_crossing_id").alias("_sid"))
    df = left_join_nonnull(photos, x, ["folder"], ["_ref"])
    return df.withColumn("official_id", F.coalesce(F.col("_sid"), F.col("folder"))).drop("_sid")


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_folders(photo_parts(read_table(spark, tables_dir, "photo_files")), crosswalk(spark, tables_dir))


def photo_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo manifest with folder, file name and length, resolved to the official ID."""
    return manifest(spark, tables_dir).select(
        "path",
        "year",
        "folder",
        "photo_name",
        "photo_name_length",
        "official_id",
        (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb"),
    )


def captured_time() -> Column:
    """Capture time: EXIF original time, else file creation time."""
    return F.coalesce(parse_exif_time("date_time_original"), parse_exif_time("create_date"))


def photo_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points of photos marked keep ('_k_') and not no-map ('_nm_')."""
    df = photo_parts(read_table(spark, tables_dir, "photo_files"))
    name = F.col("photo_name")
    keep = name.contains("_k_") & ~name.contains("_nm_")
    return df.where(keep & F.col("gps_latitude").isNotNull() & F.col("gps_longitude").isNotNull()).select(
        "path",
        captured_time().alias("captured"),
        "gps_latitude",
        "gps_longitude",
        F.concat(F.lit(PHOTO_URL), F.col("path")).alias("url"),
    )


def _shows(view: str) -> Column:
    name = F.lower(F.col("photo_name"))
    if view == "upstream":
        name = F.replace(name, F.lit("downstream"), F.lit(""))
    return name.contains(view)


def photo_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required photo views missing for each assessed crossing."""
    photos = manifest(spark, tables_dir).where(F.col("official_id").isNotNull())
    per_site = photos.groupBy(F.col("official_id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("n_photos"), *[F.max(_shows(v)).alias(f"has_{v}") for v in REQUIRED_VIEWS]
    )
    sites = keyed_assessments(spark, tables_dir).where(F.col("site_id").isNotNull()).select("site_id").distinct()
    df = sites.join(per_site, "site_id", "left")
    missing = F.array_compact(
        F.array(*[F.when(~F.coalesce(F.col(f"has_{v}"), F.lit(False)), F.lit(v)) for v in REQUIRED_VIEWS])
    )
    return df.select("site_id", F.coalesce(F.col("n_photos"), F.lit(0)).alias("n_photos"), missing.alias("missing"))


def photo_duplicates(spark: SparkSession, tables_dir: str, min_replicates: int = 2) -> DataFrame:
    """Photos sharing a surveyor and capture time, with one copy marked to keep.

    The kept copy prefers a renamed file (not 'IMG_...'), then the longest
    name, then the smallest path. Groups are found by aggregation and joined
    back, so a large group never sits whole in one window partition.
    """
    df = photo_parts(read_table(spark, tables_dir, "photo_files")).withColumn("captured", captured_time())
    df = df.where(F.col("captured").isNotNull())
    pref = F.struct(
        F.col("photo_name").startswith("IMG_").alias("camera_name"),
        (-F.col("photo_name_length")).alias("neg_len"),
        F.col("path").alias("path"),
    )
    groups = (
        df.groupBy("surveyor", "captured")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(pref).alias("_best"))
        .where(F.col("group_size") >= min_replicates)
        .select(
            F.col("surveyor").alias("_s"), F.col("captured").alias("_c"), "group_size", F.col("_best.path").alias("_keep")
        )
    )
    joined = df.join(groups, df["surveyor"].eqNullSafe(groups["_s"]) & (df["captured"] == groups["_c"]))
    return joined.select("path", "captured", "group_size", (F.col("path") == F.col("_keep")).alias("keep"))


def photo_view(name: Column) -> Column:
    low = F.lower(name)
    out = None
    for v in VIEW_SEARCH_ORDER:
        out = F.when(low.contains(v), F.lit(v)) if out is None else out.when(low.contains(v), F.lit(v))
    return out.otherwise(F.lit("other"))


def photo_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy plan: each photo to ``submission/<official id>/<view>_<name>``."""
    df = manifest(spark, tables_dir).withColumn("view", photo_view(F.col("photo_name")))
    target = F.concat(
        F.lit("submission/"), F.col("official_id").cast("string"), F.lit("/"), F.col("view"), F.lit("_"), F.col("photo_name")
    )
    return df.select("path", "official_id", "view", target.alias("target"))


def photo_size_listing(spark: SparkSession, tables_dir: str, pattern: str = r"(?i)\.jpg$") -> DataFrame:
    """Files matching ``pattern`` per year and folder, with counts and size in MB."""
    df = photo_parts(read_table(spark, tables_dir, "photo_files")).where(F.col("path").rlike(pattern))
    return df.groupBy("year", "folder").agg(
        F.count(F.lit(1)).alias("n_files"), (F.sum("size_bytes") / BYTES_PER_MB).alias("total_mb")
    )


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per surveyor and site visit, with the interval it covers.

    A visit lasts until the same surveyor's next visit starts; the last one
    lasts to the end of its day. The next start is looked up in two steps
    so no window holds all of one surveyor's visits: within the surveyor's
    day, then, for the day's last visit, the first start of the surveyor's
    next visit day (a window over at most one row per calendar day).
    """
    cards = read_table(spark, tables_dir, "habitat_sites").select("local_name", "date_time_start", "crew_members")
    crew = F.filter(F.transform(F.split(F.col("crew_members"), "[,;]"), lambda s: F.trim(s)), lambda s: s != "")
    visits = (
        cards.select("local_name", F.col("date_time_start").alias("visit_start"), F.explode(crew).alias("surveyor"))
        .dropDuplicates(["surveyor", "visit_start", "local_name"])
        .withColumn("_day", F.to_date("visit_start"))
    )
    in_day = Window.partitionBy("surveyor", "_day").orderBy("visit_start", "local_name")
    day_firsts = visits.groupBy("surveyor", "_day").agg(F.min("visit_start").alias("_first"))
    next_day = day_firsts.select(
        "surveyor", "_day", F.lead("_first").over(Window.partitionBy("surveyor").orderBy("_day")).alias("_next_day_first")
    )
    end_of_day = F.date_trunc("day", F.col("visit_start")) + F.make_interval(days=F.lit(1))
    return (
        visits.withColumn("_next_in_day", F.lead("visit_start").over(in_day))
        .join(next_day, ["surveyor", "_day"])
        .select(
            "local_name",
            "visit_start",
            "surveyor",
            F.coalesce(F.col("_next_in_day"), F.col("_next_day_first"), end_of_day).alias("visit_end"),
        )
    )


def photos_to_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each photo to the site visit its surveyor was on when it was taken.

    Visits are expanded to the calendar days they cover and joined to photos
    on (surveyor, day), then filtered to the covering interval: an equi-join
    instead of a range join, with no pairing beyond one day.
    """
    visits = site_visits(spark, tables_dir)
    days = F.sequence(
        F.to_date("visit_start"),
        F.to_date(F.col("visit_end") - F.make_interval(secs=F.lit(0.000001))),
    )
    vd = visits.select("surveyor", "local_name", "visit_start", "visit_end", F.explode(days).alias("_day"))
    photos = (
        read_table(spark, tables_dir, "photo_files")
        .select("path", "surveyor", "date_time_original", "create_date")
        .withColumn("captured", captured_time())
        .where(F.col("captured").isNotNull() & F.col("surveyor").isNotNull())
        .withColumn("_day", F.to_date("captured"))
    )
    j = photos.join(vd, ["surveyor", "_day"])
    return j.where((F.col("captured") >= F.col("visit_start")) & (F.col("captured") < F.col("visit_end"))).select(
        "path", "local_name", "visit_start"
    )
