"""Report, submission and storage jobs that combine the crossing, site-card
and fish tables: programme summary, permit sheet, map layers, per-phase
exports, QA versions, model snapshots and phase 2 benefit per cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from troutline.functions.geo import utm_to_lonlat
from troutline.functions.numeric import round_half_even
from troutline.functions.text import squish, upper_first
from troutline.operators.joins import left_join_nonnull
from troutline.operators.spatial import lines_near_points
from troutline.operators.stage import stage
from troutline.plans.catchment import catchments
from troutline.plans.crossings import (
    CROSSING_ASSESSMENTS_COLUMNS,
    clean_assessments,
    distinct_assessments,
    keyed_assessments,
    latest_model,
    latest_per_crossing,
    phase_of_source,
    priced_assessments,
    remediation_priority,
    score_barriers,
)
from troutline.plans.fish import COLLECTION_KEYS, fished_units, keyed_fish, species_lists, tag_lines, with_tags
from troutline.plans.habitat import chosen_cards, prepared_cards, site_cards, upstream_cards
from troutline.plans.spatial import ROAD_SEARCH_CUTOFF_M
from troutline.sources.sinks import export_features, write_by_key, write_csv_table
from troutline.sources.tables import read_table
from troutline.sources.versions import VersionedTable
from troutline.sources.workspace import job_dir


def program_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row programme summary: dates, assessments by phase and result, km surveyed, fish."""
    a = score_barriers(distinct_assessments(spark, tables_dir)).withColumn("phase", phase_of_source())
    res = F.col("barrier_result")
    summary = a.agg(
        F.min(F.to_date("date_time_start")).alias("first_date"),
        F.max(F.to_date("date_time_start")).alias("last_date"),
        F.count_if(F.col("phase") == 1).alias("n_phase1"),
        F.count_if(F.col("phase") == 2).alias("n_phase2"),
        F.count_if(F.col("phase") == 3).alias("n_reassessed"),
        F.count_if(res == "Barrier").alias("n_barrier"),
        F.count_if(res == "Potential").alias("n_potential"),
        F.count_if(res == "Passable").alias("n_passable"),
    )
    km = site_cards(spark, tables_dir).select(
        round_half_even(F.coalesce(F.sum("site_length"), F.lit(0.0)) / 1000.0, 0).cast("bigint")
    )
    fish = with_tags(keyed_fish(spark, tables_dir), tag_lines(spark, tables_dir)).select(
        F.struct(
            F.count_if(~F.col("is_nfc") & F.col("species").isNotNull()).alias("caught"),
            F.count_if(F.col("pit_tag_id").isNotNull()).alias("tagged"),
        )
    )
    fish_counts = fish.scalar()
    return summary.select(
        "*",
        km.scalar().alias("km_surveyed"),
        fish_counts["caught"].alias("fish_caught"),
        fish_counts["tagged"].alias("fish_tagged"),
    )


def permit_submission(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection rows with site comments merged in; writes the site sheet without EF units."""
    fish = keyed_fish(spark, tables_dir, copies=True)
    comments = (
        fish.where(F.col("comments").isNotNull())
        .select(*COLLECTION_KEYS, "comments")
        .distinct()
        .groupBy(*COLLECTION_KEYS)
        .agg(F.array_join(F.array_sort(F.collect_list("comments")), "; ").alias("fish_comments"))
    )
    groups = fish.select(*COLLECTION_KEYS).distinct()
    g = groups.join(comments, [groups[k].eqNullSafe(comments[k]) for k in COLLECTION_KEYS], "left").select(
        *[groups[k] for k in COLLECTION_KEYS], "fish_comments"
    )
    cards = chosen_cards(prepared_cards(spark, tables_dir))
    site = cards.select(F.col("local_name_clean").alias("_k"), F.col("comments").alias("site_comment"))
    j = left_join_nonnull(g, site, ["local_name_clean"], ["_k"])
    site_part = F.when(
        F.col("site_comment").isNotNull(),
        F.concat(F.lit("Site "), F.col("local_name_clean"), F.lit(". "), F.col("site_comment")),
    )
    out_col = F.when(
        site_part.isNotNull() | F.col("fish_comments").isNotNull(), F.concat_ws(" ", site_part, F.col("fish_comments"))
    )
    out = out_dir or job_dir(spark, "permit_submission", tables_dir)
    sheet = cards.where(F.col("ef").isNull()).select(
        "local_name_clean", "gazetted_names", "date_time_start", "utm_zone", "utm_easting", "utm_northing", "comments"
    )
    write_csv_table(sheet, f"{out}/site_sheet", order=[F.col("local_name_clean")])
    return j.select(
        F.col("local_name_clean").alias("local_name"),
        "sampling_method",
        "method_number",
        "pass_number",
        F.col("species_name").alias("species"),
        "life_stage",
        out_col.alias("comments_out"),
    )


def habitat_map_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map points: species caught per electrofishing unit, and obstacles from site cards."""
    units = species_lists(keyed_fish(spark, tables_dir, copies=True))
    cards = chosen_cards(prepared_cards(spark, tables_dir)).where(
        F.col("utm_zone").isNotNull() & F.col("utm_easting").isNotNull() & F.col("utm_northing").isNotNull()
    )
    ll = utm_to_lonlat("utm_zone", "utm_easting", "utm_northing")
    fish_layer = units.join(
        cards.select(F.col("local_name_clean").alias("local_name"), ll.alias("ll")), "local_name"
    ).select(F.lit("fish").alias("layer"), "local_name", F.col("species_list").alias("label"), "ll")
    obstacles = site_cards(spark, tables_dir).where(F.col("feature_type").isNotNull())
    label = F.concat_ws(" ", F.col("feature_type"), F.col("feature_height_length_method").cast("string"))
    obstacle_layer = obstacles.select(F.lit("obstacle").alias("layer"), "local_name", label.alias("label"), ll.alias("ll"))
    layers = fish_layer.unionByName(obstacle_layer).select(
        "layer", "local_name", "label", F.col("ll.lon").alias("lon"), F.col("ll.lat").alias("lat")
    )
    # Stored once; the features and the result read the table.
    layers = stage(layers, "habitat-points")
    out = out_dir or job_dir(spark, "habitat_map_layers", tables_dir)
    export_features(layers, f"{out}/features")
    return layers


CROSSING_DATA_URL = "https://data.example.org/crossing/"


def crossing_map_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phase 1 crossing points (latest assessment per site) with priority and data link."""
    # Stored once; the features and the result read the table.
    layer = stage(phase1_points(spark, tables_dir), "phase1-points")
    out = out_dir or job_dir(spark, "crossing_map_layers", tables_dir)
    export_features(layer.withColumn("layer", F.lit("phase1")), f"{out}/features")
    return layer


def phase1_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = score_barriers(keyed_assessments(spark, tables_dir)).where(
        (phase_of_source() == 1)
        & F.col("site_id").isNotNull()
        & F.col("utm_zone").isNotNull()
        & F.col("easting").isNotNull()
        & F.col("northing").isNotNull()
    )
    a = a.withColumn("priority", upper_first(remediation_priority(F.col("barrier_result"), F.col("habitat_value"))))
    latest = a.groupBy("site_id").agg(
        F.max(F.struct("date_time_start", "assessment_id", "utm_zone", "easting", "northing", "barrier_result", "priority")).alias("l")
    )
    ll = utm_to_lonlat("l.utm_zone", "l.easting", "l.northing")
    return latest.select(
        "site_id",
        F.col("l.assessment_id").alias("assessment_id"),
        ll["lon"].alias("lon"),
        ll["lat"].alias("lat"),
        F.col("l.barrier_result").alias("barrier_result"),
        F.col("l.priority").alias("priority"),
        F.concat(F.lit(CROSSING_DATA_URL), F.col("site_id").cast("string")).alias("data_link"),
    )


def confirmation_map_layer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phase 2 crossings as map points at their upstream habitat site.

    Crossings without an upstream site card stay in the table, without a
    position, and are left out of the written layer.
    """
    phase2 = priced_assessments(spark, tables_dir).where(F.col("source") == "pscis_phase2.xlsm")
    ll = utm_to_lonlat("utm_zone", "utm_easting", "utm_northing")
    cards = upstream_cards(spark, tables_dir).select(
        F.col("site").alias("official_id"),
        ll["lon"].alias("lon"),
        ll["lat"].alias("lat"),
        F.col("rearing_m").alias("upstream_habitat_length_m"),
        "comments",
    )
    priorities = phase1_points(spark, tables_dir).select(
        F.col("site_id").alias("official_id"),
        F.when(F.col("priority") == "Mod", F.lit("Moderate")).otherwise(F.col("priority")).alias("priority"),
    )
    points = (
        latest_per_crossing(phase2, ["barrier_result", "cost_est_1000s"])
        .join(cards, "official_id", "left")
        .join(priorities, "official_id", "left")
        .select(
            *["official_id", "assessment_id", "lon", "lat", "barrier_result", "cost_est_1000s"],
            *["upstream_habitat_length_m", "priority", "comments"],
            F.concat(F.lit(CROSSING_DATA_URL), F.col("official_id").cast("string")).alias("data_link"),
        )
    )
    points = stage(points, "phase2-points")
    out = out_dir or job_dir(spark, "confirmation_map_layer", tables_dir)
    placed = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    export_features(placed.withColumn("layer", F.lit("phase2")), f"{out}/features")
    return points


def habitat_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase 2 crossings with stream, road, tenure, position, species, habitat gain and priority."""
    phase2 = keyed_assessments(spark, tables_dir).where(F.col("assess_type_phase2") == "Yes")
    shown = ["stream_name", "road_name", "utm_zone", "easting", "northing", "habitat_value"]
    latest = latest_per_crossing(phase2, shown)
    cards = upstream_cards(spark, tables_dir).select(
        F.col("site").alias("official_id"),
        "species_codes",
        round_half_even(F.col("rearing_m") / 1000.0, 1).alias("habitat_gain_km"),
        "priority",
        "comments",
    )
    metres = [round_half_even(c, 0).cast("long").cast("string") for c in ("easting", "northing")]
    return (
        latest.join(cards, "official_id", "left")
        .join(nearby_tenure(spark, tables_dir, latest), "official_id", "left")
        .select(
            *["official_id", "assessment_id", "stream_name", "road_name", "tenure"],
            F.concat(metres[0], F.lit(" "), metres[1]).alias("utm"),
            *["utm_zone", "species_codes", "habitat_gain_km", "habitat_value", "priority", "comments"],
        )
    )


def nearby_tenure(spark: SparkSession, tables_dir: str, crossings: DataFrame) -> DataFrame:
    """``official_id, tenure``: holders and labels of active roads near each crossing, each text once."""
    roads = read_table(spark, tables_dir, "road_lines").where(F.col("life_cycle_status_code") == "ACTIVE")
    roads = roads.dropDuplicates(["road_id"])
    near = lines_near_points(
        crossings.select("official_id", "utm_zone", F.col("easting").alias("px"), F.col("northing").alias("py")),
        roads.select("road_id", "utm_zone", F.col("line").alias("vertices")),
        "official_id",
        "road_id",
        ROAD_SEARCH_CUTOFF_M,
    )
    text = F.concat_ws(" ", *[F.nullif(F.trim(c), F.lit("")) for c in ("client_name", "map_label")])
    named = near.join(roads.select("road_id", text.alias("text")), "road_id").where(F.col("text") != "")
    return named.groupBy("official_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "; ").alias("tenure"))


def site_summary(spark: SparkSession, tables_dir: str, crossings: list[int] | None = None) -> DataFrame:
    """Culvert, catchment, fishing effort and fish density side by side per crossing.

    ``crossings`` lists official IDs or field references; without it, all
    phase 2 crossings are shown. Density counts only fish and area of units
    whose area is known.
    """
    keyed = score_barriers(keyed_assessments(spark, tables_dir))
    if crossings is None:
        chosen = keyed.where(F.col("assess_type_phase2") == "Yes")
    else:
        chosen = keyed.where(F.col("official_id").isin(crossings) | F.col("my_crossing_reference").isin(crossings))
    # Stored once: it picks the catchments and carries the result.
    culverts = stage(latest_per_crossing(chosen, ["barrier_result", "final_score"]), "summary")
    ids = culverts.select(F.col("official_id").alias("stream_crossing_id"))
    ground = catchments(spark, tables_dir, latest_model(spark, tables_dir).join(ids, "stream_crossing_id", "left_semi"))
    area = F.when(F.col("area_m2") > 0, F.col("area_m2"))
    fished = (
        fished_units(spark, tables_dir)
        .groupBy(F.col("site").alias("official_id"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("area_m2").alias("area_fished_m2"),
            F.sum("fish").alias("fish_caught"),
            (F.sum(F.when(area.isNotNull(), F.col("fish"))) / F.sum(area) * 100.0).alias("density_100m2"),
        )
    )
    return (
        culverts.join(ground.withColumnRenamed("stream_crossing_id", "official_id"), "official_id", "left")
        .join(fished, "official_id", "left")
        .select(
            *["official_id", "assessment_id", "barrier_result", "final_score"],
            *["area_ha", "elev_min", "elev_max", "elev_median"],
            F.coalesce("units", F.lit(0).cast("long")).alias("units"),
            "area_fished_m2",
            F.coalesce("fish_caught", F.lit(0).cast("long")).alias("fish_caught"),
            "density_100m2",
        )
    )


def export_by_phase(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV folder per phase of valid assessments; report what each folder holds."""
    valid = clean_assessments(read_table(spark, tables_dir, "crossing_assessments")).where("valid")
    out = out_dir or job_dir(spark, "export_by_phase", tables_dir)
    write_by_key(valid, "phase", f"{out}/by_phase")
    schema = StructType([f for f in valid.schema.fields if f.name != "phase"] + [StructField("phase", IntegerType())])
    back = spark.read.schema(schema).option("header", True).csv(f"{out}/by_phase")
    return back.groupBy("phase").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.to_date("date_time_start")).alias("first_date"),
        F.max(F.to_date("date_time_start")).alias("last_date"),
    )


def assessment_versions(
    spark: SparkSession, tables_dir: str, restore: str = "before_qa", out_dir: str | None = None
) -> DataFrame:
    """Store the assessment table before and after QA as versions; return one restored.

    'before_qa' is the submitted table with copies collapsed; 'after_qa'
    drops quarantined rows and squeezes stream names. Both keep the form's
    columns, so either can replace the other.
    """
    raw = distinct_assessments(spark, tables_dir)
    checks = clean_assessments(raw).select("assessment_id", "valid")
    after = raw.join(checks, "assessment_id").where("valid").drop("valid").withColumn("stream_name", squish("stream_name"))
    table = VersionedTable(spark, out_dir or job_dir(spark, "assessment_versions", tables_dir))
    table.commit(raw.select(*CROSSING_ASSESSMENTS_COLUMNS), "before_qa")
    table.commit(after.select(*CROSSING_ASSESSMENTS_COLUMNS), "after_qa")
    return table.read(restore).select(*CROSSING_ASSESSMENTS_COLUMNS)


def snapshot_refresh(spark: SparkSession, tables_dir: str, refresh: bool = True, out_dir: str | None = None) -> DataFrame:
    """Replace the stored model snapshot when ``refresh`` is set, else read the stored copy.

    A refresh writes a new version and then records it in the commit log, so
    readers switch from the old snapshot to the new one in a single step.
    """
    table = VersionedTable(spark, out_dir or job_dir(spark, "snapshot_refresh", tables_dir))
    if refresh or not table.exists():
        model = read_table(spark, tables_dir, "modelled_crossings").distinct()
        table.commit(model, f"v{len(table.versions())}")
    return table.read()


def cost_benefit_phase2(spark: SparkSession, tables_dir: str, length_scale: float = 1.0) -> DataFrame:
    """Phase 2 barriers: surveyed upstream habitat per $1000 of replacement.

    The length is the surveyed length of the crossing's upstream habitat
    site (metres); the area ratio uses the assessment's downstream channel
    width as a triangular channel, and the upstream site's mean width is
    shown alongside. ``length_scale`` multiplies the length (the original
    report multiplied metres by 1000).
    """
    df = priced_assessments(spark, tables_dir).where(
        (phase_of_source() == 2) & F.col("barrier_result").isin("Barrier", "Potential")
    )
    cards = chosen_cards(prepared_cards(spark, tables_dir).where(F.col("ef").isNull() & (F.col("location") == "us")))
    up = cards.select(
        F.col("site").alias("_site"),
        F.col("site_length").alias("upstream_length_m"),
        F.col("channel_width_avg").alias("upstream_channel_width_m"),
    ).dropDuplicates(["_site"])
    j = left_join_nonnull(df, up, ["official_id"], ["_site"])
    cost, w = F.col("cost_est_1000s"), F.col("downstream_channel_width_meters")
    length = F.col("upstream_length_m") * F.lit(length_scale)
    ok = cost.isNotNull() & (cost != 0) & length.isNotNull()
    return j.select(
        "assessment_id",
        "official_id",
        "barrier_result",
        "cost_est_1000s",
        "upstream_length_m",
        "upstream_channel_width_m",
        F.when(ok, round_half_even(length / cost, 1)).alias("linear_m_per_1000"),
        F.when(ok, round_half_even(length * w * 0.5 / cost, 1)).alias("area_m2_per_1000"),
    )
