"""Crossing assessments: ingest, keys, barrier scores, replacement sizing,
costs, habitat benefit per dollar, priorities and submission sheets.

The chain is one lazy plan: the crosswalk join (on the field reference) and
the model join (on the official ID) are the only shuffles; rate tables are
literal lookups broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.functions.text import (
    TRIBUTARY_RULES,
    norm_lower,
    replace_terms,
    squish,
    yes_no_flag,
)
from troutline.functions.numeric import round_half_even, round_to_multiple
from troutline.functions.time import instant_as_utc_clock
from troutline.operators.joins import left_join_nonnull
from troutline.sources.sinks import write_csv_table
from troutline.sources.tables import CROSSING_ASSESSMENTS, read_table
from troutline.sources.versions import VersionedTable
from troutline.sources.workspace import job_dir

# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------

# Workbook each assessment came from, and the survey phase it stands for.
PHASE_OF_SOURCE = [("pscis_phase1", 1), ("pscis_phase2", 2), ("pscis_reassessments", 3)]

BARRIER_STATUSES = ["BARRIER", "POTENTIAL"]
CROSSING_ASSESSMENTS_COLUMNS = [f.name for f in CROSSING_ASSESSMENTS.fields]


def phase_of_source(source: str | Column = "source") -> Column:
    src = F.col(source) if isinstance(source, str) else source
    out = None
    for prefix, phase in PHASE_OF_SOURCE:
        cond = src.startswith(prefix)
        out = F.when(cond, F.lit(phase)) if out is None else out.when(cond, F.lit(phase))
    return out.cast("int")


def distinct_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted assessments with exact re-submitted copies collapsed.

    Rows sharing an ``assessment_id`` are copies, so one per id is kept;
    the aggregate is partial (map-side) before the shuffle.
    """
    return read_table(spark, tables_dir, "crossing_assessments").dropDuplicates(["assessment_id"])


def crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field reference -> official crossing ID, one row per reference."""
    return (
        read_table(spark, tables_dir, "crossing_ids")
        .select("external_crossing_reference", "stream_crossing_id")
        .dropDuplicates(["external_crossing_reference"])
    )


def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows of the most recent model run (one per crossing).

    The run number is a scalar subquery, so only that run's rows are kept
    and no join is needed.
    """
    model = read_table(spark, tables_dir, "modelled_crossings")
    latest = model.select(F.max("model_run_id")).scalar()
    return model.where(F.col("model_run_id") == latest)


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------


def add_crossing_keys(assessments: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Backfill the official ID from the crosswalk and derive the site keys.

    ``official_id`` is the form's own ID, else the crosswalk's ID for the
    field reference. ``site_id`` falls back to the field reference;
    ``aggregated_crossings_id`` keeps a 10-digit reference and lifts shorter
    ones by 10^9 so they cannot collide with official IDs.
    """
    joined = left_join_nonnull(
        assessments, xwalk, ["my_crossing_reference"], ["external_crossing_reference"]
    )
    ref = F.col("my_crossing_reference")
    official = F.coalesce(F.col("pscis_crossing_id"), F.col("stream_crossing_id"))
    ten_digits = (ref >= F.lit(1_000_000_000)) & (ref < F.lit(10_000_000_000))
    return (
        joined.withColumn("official_id", official)
        .withColumn("backfilled", F.col("pscis_crossing_id").isNull() & F.col("stream_crossing_id").isNotNull())
        .withColumn("site_id", F.coalesce(F.col("official_id"), ref))
        .withColumn(
            "aggregated_crossings_id",
            F.coalesce(F.col("official_id"), F.when(ten_digits, ref).otherwise(ref + F.lit(1_000_000_000))),
        )
        .drop("stream_crossing_id")
    )


def keyed_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_crossing_keys(distinct_assessments(spark, tables_dir), crosswalk(spark, tables_dir))


def latest_per_crossing(keyed: DataFrame, columns: list[str]) -> DataFrame:
    """``official_id, assessment_id`` and ``columns`` of each official ID's latest
    assessment, ties to the larger assessment id."""
    latest = F.max(F.struct("date_time_start", "assessment_id", *columns)).alias("_latest")
    rows = keyed.where(F.col("official_id").isNotNull()).groupBy("official_id").agg(latest)
    return rows.select("official_id", *[F.col(f"_latest.{c}").alias(c) for c in ["assessment_id", *columns]])


# ---------------------------------------------------------------------------
# Barrier score
# ---------------------------------------------------------------------------

# Passage score breaks: (upper bound exclusive, score), last is the score above.
LENGTH_BREAKS = [(15.0, 0), (30.0, 3)], 6
OUTLET_DROP_BREAKS = [(0.15, 0), (0.30, 5)], 10
CULVERT_SLOPE_BREAKS = [(1.0, 0), (3.0, 5)], 10
WIDTH_RATIO_BREAKS = [(1.0, 0), (1.3, 3)], 6
# Embedment passes at this depth (m) or this share of the diameter.
EMBED_DEPTH_MIN, EMBED_SHARE_MIN = 0.3, 0.2
EMBED_SHALLOW_SCORE, EMBED_NONE_SCORE = 5, 10
# Result classes of the summed score.
RESULT_BREAKS = [(15, "Passable"), (20, "Potential")], "Barrier"
UNSCORED_TYPES = ["Open Bottom Structure", "Ford"]


def _ladder(x: Column, breaks) -> Column:
    steps, top = breaks
    out = None
    for bound, score in steps:
        cond = x < F.lit(bound)
        out = F.when(cond, F.lit(score)) if out is None else out.when(cond, F.lit(score))
    return out.when(x.isNotNull(), F.lit(top))


def score_barriers(df: DataFrame) -> DataFrame:
    """Five passage scores, their sum and Passable / Potential / Barrier.

    Bridges and fords score 0. A missing input leaves its score null, the
    sum null and the result 'Unknown'.
    """
    ctype = F.col("crossing_type")
    unscored = ctype.isin(*UNSCORED_TYPES)
    embedded = yes_no_flag("continuous_embeddedment_yes_no")
    depth = F.col("average_depth_embededdment_meters")
    diameter = F.nullif(F.col("diameter_or_span_meters"), F.lit(0.0))
    ratio = F.col("downstream_channel_width_meters") / diameter
    deep = (depth >= F.lit(EMBED_DEPTH_MIN)) | (depth >= F.lit(EMBED_SHARE_MIN) * diameter)
    embed = (
        F.when(embedded.isNull(), F.lit(None))
        .when(~embedded, F.lit(EMBED_NONE_SCORE))
        .when(depth.isNull(), F.lit(EMBED_SHALLOW_SCORE))
        .when(deep, F.lit(0))
        .when(~deep, F.lit(EMBED_SHALLOW_SCORE))
    )

    def scored(expr: Column) -> Column:
        return F.when(ctype.isNull(), F.lit(None)).when(unscored, F.lit(0)).otherwise(expr).cast("int")

    out = df.withColumns(
        {
            "length_score": scored(_ladder(F.col("length_or_width_meters"), LENGTH_BREAKS)),
            "embed_score": scored(embed),
            "outlet_drop_score": scored(_ladder(F.col("outlet_drop_meters"), OUTLET_DROP_BREAKS)),
            "culvert_slope_score": scored(_ladder(F.col("culvert_slope_percent"), CULVERT_SLOPE_BREAKS)),
            "stream_width_ratio": ratio,
            "stream_width_ratio_score": scored(_ladder(ratio, WIDTH_RATIO_BREAKS)),
        }
    )
    final = (
        F.col("length_score")
        + F.col("embed_score")
        + F.col("outlet_drop_score")
        + F.col("culvert_slope_score")
        + F.col("stream_width_ratio_score")
    )
    steps, top = RESULT_BREAKS
    result = F.when(final.isNull(), F.lit("Unknown"))
    for bound, label in steps:
        result = result.when(final < F.lit(bound), F.lit(label))
    return out.withColumn("final_score", final.cast("int")).withColumn("barrier_result", result.otherwise(F.lit(top)))


SCORE_COLUMNS = [
    "assessment_id",
    "length_score",
    "embed_score",
    "outlet_drop_score",
    "culvert_slope_score",
    "stream_width_ratio",
    "stream_width_ratio_score",
    "final_score",
    "barrier_result",
]


def barrier_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish-passage score and result for every distinct assessment."""
    return score_barriers(distinct_assessments(spark, tables_dir)).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# Replacement structure
# ---------------------------------------------------------------------------

OBS, SS_CBS = "OBS", "SS-CBS"


def size_structures(
    df: DataFrame,
    fill: float = 3.0,
    bridge: float = 15.0,
    max_width: float = 10.0,
    culvert_span: float = 3.0,
    wide_culvert_span: float = 4.5,
) -> DataFrame:
    """Replacement type and span for a scored crossing.

    Barriers and potential barriers on channels 2 m or wider get an
    open-bottom structure of ``bridge`` m, others a streambed-simulation
    culvert. Fill deeper than ``fill`` lengthens the span by 3 m per metre;
    very wide channels add their width over ``max_width``; moderately wide
    channels under deep fill fall back to a wider culvert. Spans are rounded
    to the nearest 0.5 m (ties to the even multiple).
    """
    res = F.col("barrier_result")
    blocked = res.isin("Barrier", "Potential")
    no_fix = res.isin("Passable", "Unknown") | res.isNull()
    w, f = F.col("downstream_channel_width_meters"), F.col("fill_depth_meters")
    over = f - F.lit(fill)
    fix = F.when(blocked & (w >= 2), F.lit(OBS)).when(no_fix, F.lit(None)).otherwise(F.lit(SS_CBS))
    span = F.when(blocked & (w >= 2), F.lit(bridge)).when(no_fix, F.lit(None)).otherwise(F.lit(culvert_span))
    span = F.when(blocked & (over > 0), F.lit(bridge) + F.lit(3.0) * over).otherwise(span)
    span = F.when((span < w + F.lit(4.0)) & (w > F.lit(max_width)), span + w - F.lit(max_width)).otherwise(span)
    wide_culvert = blocked & (w > 2) & (w <= 3.5) & (f > 5)
    fix = F.when(wide_culvert, F.lit(SS_CBS)).otherwise(fix)
    span = F.when(wide_culvert, F.lit(wide_culvert_span)).otherwise(span)
    span = round_to_multiple(span, 0.5)
    return df.withColumn("crossing_fix_code", fix).withColumn("recommended_diameter_or_span_meters", span.cast("double"))


def structure_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended replacement structure and span per assessment."""
    scored = score_barriers(distinct_assessments(spark, tables_dir))
    return size_structures(scored).select(
        "assessment_id", "barrier_result", "crossing_fix_code", "recommended_diameter_or_span_meters"
    )


# ---------------------------------------------------------------------------
# Road class and cost
# ---------------------------------------------------------------------------

# Text rewrites turning tenure/transport descriptions into a road class word.
ROAD_CLASS_RULES = [
    ("Forest Service Road", "fsr"),
    ("Road ", ""),
    ("Special Use Permit, ", "Permit-Special-"),
]


def classify_roads(model: DataFrame) -> DataFrame:
    """Road class and surface from tenure, transport and rail attributes."""
    ften = F.col("ften_file_type_description")
    rail = F.col("rail_owner_name")
    text = F.coalesce(ften, F.col("transport_line_type_description"), F.when(rail.isNotNull(), F.lit("rail")))
    road_class = F.lower(F.substring_index(replace_terms(text, ROAD_CLASS_RULES), " ", 1))
    surface = F.coalesce(
        F.col("transport_line_surface_description"),
        F.when(ften.isNotNull(), F.lit("loose")),
        F.when(rail.isNotNull(), F.lit("rail")),
    )
    return model.withColumn("road_class", road_class).withColumn("road_surface", surface)


def road_class_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road class and surface for each crossing of the latest model run."""
    return classify_roads(latest_model(spark, tables_dir)).select("stream_crossing_id", "road_class", "road_surface")


# Replacement rates in thousands of dollars by road class and surface:
# (class, surface, bridge per metre of span, embedded culvert flat rate).
REPLACEMENT_RATES = [
    ("fsr", "rough", 30.0, 100.0),
    ("fsr", "loose", 30.0, 100.0),
    ("resource", "rough", 30.0, 100.0),
    ("resource", "loose", 30.0, 100.0),
    ("permit", "rough", 30.0, 100.0),
    ("permit", "loose", 30.0, 100.0),
    ("unclassified", "rough", 30.0, 100.0),
    ("unclassified", "loose", 30.0, 100.0),
    ("permit", "unknown", 30.0, 100.0),
    ("unclassified", "paved", 50.0, 150.0),
    ("unclassified", "unknown", 50.0, 150.0),
    ("local", "loose", 100.0, 200.0),
    ("local", "paved", 200.0, 400.0),
    ("collector", "paved", 200.0, 400.0),
    ("arterial", "paved", 750.0, 1500.0),
    ("highway", "paved", 750.0, 1500.0),
    ("rail", "rail", 750.0, 1500.0),
]


def rates_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        REPLACEMENT_RATES,
        "road_class string, road_surface string, bridge_rate double, culvert_rate double",
    )


# Modelled habitat above a crossing: all of it, and up to the next barriers.
HABITAT_KM = ["network_km", "belowupstrbarriers_network_km"]
MODEL_ATTRIBUTES = [
    "watershed_group_code",
    "road_class",
    "road_surface",
    *[f"{species}_{c}" for species in ["st", "bt"] for c in HABITAT_KM],
    "barrier_status",
]


def priced_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct assessments with keys, scores, structure, road class and cost.

    One left join brings in the latest model row of each official ID (road
    class, habitat km, watershed group); the 17-row rate table is a literal
    broadcast lookup.
    """
    model = classify_roads(latest_model(spark, tables_dir)).select(
        F.col("stream_crossing_id").alias("_model_id"), *MODEL_ATTRIBUTES
    )
    df = size_structures(score_barriers(keyed_assessments(spark, tables_dir)))
    df = left_join_nonnull(df, model, ["official_id"], ["_model_id"])
    df = df.join(F.broadcast(rates_frame(spark)), ["road_class", "road_surface"], "left")
    cost = (
        F.when(F.col("crossing_fix_code") == SS_CBS, F.col("culvert_rate"))
        .when(F.col("crossing_fix_code") == OBS, F.col("bridge_rate") * F.col("recommended_diameter_or_span_meters"))
    )
    return df.withColumn("cost_est_1000s", round_half_even(cost, 0)).drop("bridge_rate", "culvert_rate")


def replacement_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement cost (thousands of dollars) of each assessed crossing."""
    return priced_assessments(spark, tables_dir).select(
        "assessment_id",
        "official_id",
        "crossing_fix_code",
        "recommended_diameter_or_span_meters",
        "road_class",
        "road_surface",
        "cost_est_1000s",
    )


def _per_cost(km: Column, cost: Column, width: Column | None = None) -> Column:
    value = km * 1000.0 if width is None else km * 1000.0 * width * 0.5
    return F.when(cost.isNotNull() & (cost != 0) & km.isNotNull(), round_half_even(value / cost, 1))


def cost_benefit_phase1(spark: SparkSession, tables_dir: str, species: str = "ST") -> DataFrame:
    """Phase 1 barriers ranked by a species' modelled habitat per $1000.

    ``species`` is the code that the model's habitat columns carry: ST
    (steelhead) or BT (bull trout). Linear ratios are metres of network per $1000; area ratios assume a
    triangular channel (half the downstream width). Gross uses all habitat
    upstream, net only the habitat below the next upstream barriers.
    """
    df = priced_assessments(spark, tables_dir).where(
        (phase_of_source() == 1) & F.col("barrier_result").isin("Barrier", "Potential")
    )
    cost, w = F.col("cost_est_1000s"), F.col("downstream_channel_width_meters")
    gross, net = [f"{species.lower()}_{c}" for c in HABITAT_KM]
    return df.select(
        "assessment_id",
        "official_id",
        "barrier_result",
        "cost_est_1000s",
        gross,
        net,
        _per_cost(F.col(gross), cost).alias("gross_linear_m_per_1000"),
        _per_cost(F.col(gross), cost, w).alias("gross_area_m2_per_1000"),
        _per_cost(F.col(net), cost).alias("net_linear_m_per_1000"),
        _per_cost(F.col(net), cost, w).alias("net_area_m2_per_1000"),
    )


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

LATE_SUBMISSION_DAYS = 180


def clean_assessments(raw: DataFrame) -> DataFrame:
    """Typed, trimmed assessment rows with a validity flag; copies collapsed."""
    df = raw.dropDuplicates(["assessment_id"])
    late = instant_as_utc_clock("submitted_at") > F.col("date_time_start") + F.make_interval(
        days=F.lit(LATE_SUBMISSION_DAYS)
    )
    no_id = F.col("pscis_crossing_id").isNull() & F.col("my_crossing_reference").isNull()
    no_place = F.col("easting").isNull() | F.col("northing").isNull() | F.col("utm_zone").isNull()
    return df.select(
        "assessment_id",
        phase_of_source().alias("phase"),
        "pscis_crossing_id",
        "my_crossing_reference",
        squish("stream_name").alias("stream_name"),
        "crossing_type",
        yes_no_flag("continuous_embeddedment_yes_no").alias("embedded"),
        yes_no_flag("backwatered_yes_no").alias("backwatered"),
        "date_time_start",
        late.alias("is_late"),
        (~(no_id | no_place)).alias("valid"),
    )


def assessment_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load assessments into a clean table and a quarantine of unusable rows.

    Both tables are overwritten as a whole, so a rerun after a stop leaves the
    same tables. Returns the stored rows of both, with their ``valid`` flag.
    """
    out = out_dir or job_dir(spark, "assessment_ingest", tables_dir)
    clean = clean_assessments(read_table(spark, tables_dir, "crossing_assessments"))
    staged = f"{out}/_staged"
    clean.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    staged_df.where("valid").write.mode("overwrite").parquet(f"{out}/assessments")
    staged_df.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/assessments").unionByName(spark.read.parquet(f"{out}/quarantine"))


def crossing_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Official, site and aggregated crossing keys of every assessment.

    The keys are merged into the stored key table by ``assessment_id``: an
    official ID on the form wins, then the stored one, then the crosswalk's,
    so an ID issued since the last run fills a null. Returns the merged
    stored table.
    """
    fresh = keyed_assessments(spark, tables_dir).select(
        "assessment_id", "official_id", "site_id", "aggregated_crossings_id", "backfilled"
    )
    table = VersionedTable(spark, out_dir or job_dir(spark, "crossing_keys", tables_dir))
    if table.exists():
        stored = table.read().alias("s")
        merged = fresh.alias("f").join(stored, "assessment_id", "full")
        on_form = F.col("f.official_id").isNotNull() & ~F.col("f.backfilled")
        keep_stored = F.col("s.official_id").isNotNull() & ~F.coalesce(on_form, F.lit(False))
        fresh = merged.select(
            "assessment_id",
            *[
                F.when(keep_stored, F.col(f"s.{c}")).otherwise(F.coalesce(F.col(f"f.{c}"), F.col(f"s.{c}"))).alias(c)
                for c in ["official_id", "site_id", "aggregated_crossings_id", "backfilled"]
            ],
        )
        version = str(len(table.versions()))
    else:
        version = "0"
    table.commit(fresh, version)
    return table.read(version)


# ---------------------------------------------------------------------------
# Scores derived from the form
# ---------------------------------------------------------------------------


def climate_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate condition, flood, vulnerability, priority and overall ratings."""
    c = F.col
    condition = c("erosion_issues") + c("embankment_fill_issues") + c("blockage_issues")
    flood = c("likelihood_flood_event_affecting_culvert") * c("consequence_flood_event_affecting_culvert")
    priority = (
        c("traffic_volume")
        + c("community_access")
        + c("cost")
        + c("constructability")
        + c("fish_bearing")
        + c("environmental_impacts")
    )
    vulnerability = condition + flood
    return distinct_assessments(spark, tables_dir).select(
        "assessment_id",
        condition.cast("int").alias("condition_rating"),
        flood.cast("int").alias("flood_risk"),
        vulnerability.cast("int").alias("vulnerability"),
        priority.cast("int").alias("priority_rating"),
        (vulnerability + priority).cast("int").alias("overall_rating"),
    )


def remediation_priority(result: Column, habitat_value: Column) -> Column:
    """high/mod/low from habitat value, one step lower for potential barriers."""
    hv = norm_lower(habitat_value)
    potential = result == "Potential"
    return (
        F.when(result == "Passable", F.lit(None))
        .when(hv == "high", F.when(potential, F.lit("mod")).otherwise(F.lit("high")))
        .when(hv == "medium", F.when(potential, F.lit("low")).otherwise(F.lit("mod")))
        .when(hv == "low", F.lit("low"))
    )


def crossing_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remediation priority from habitat value and barrier result."""
    df = score_barriers(distinct_assessments(spark, tables_dir))
    return df.select(
        "assessment_id",
        "barrier_result",
        remediation_priority(F.col("barrier_result"), F.col("habitat_value")).alias("priority"),
    )


# Remediation options for closed-bottom structures, in report order.
FIX_OPTIONS = ["streambed simulation", "add substrate", "backwater"]


def fix_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remediation options each closed-bottom crossing qualifies for."""
    df = score_barriers(distinct_assessments(spark, tables_dir)).where(
        F.col("crossing_type") == "Closed Bottom Structure"
    )
    w, slope = F.col("downstream_channel_width_meters"), F.col("stream_slope")
    drop, cslope, ratio = F.col("outlet_drop_meters"), F.col("culvert_slope_percent"), F.col("stream_width_ratio")
    conditions = [
        (w < 2) & (slope < 8),
        (drop == 0) & (cslope < 1) & (ratio < 1),
        (drop < 0.3) & (cslope < 2) & (ratio < 1.2),
    ]
    options = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in zip(FIX_OPTIONS, conditions)])
    )
    return df.select("assessment_id", options.alias("options"))


# ---------------------------------------------------------------------------
# Submission sheet
# ---------------------------------------------------------------------------

# Submission limits: longer or deeper values are clamped and noted.
LENGTH_LIMIT, LENGTH_CLAMPED = 99.9, 99.0
FILL_LIMIT, FILL_CLAMPED = 9.9, 9.9
HIGHWAY_CULVERT_MIN_ID = 1_000_000


def _number_text(c: Column) -> Column:
    return c.cast("string")


def sheet_phase() -> Column:
    """The phase that the form's own fields name, as the submission sheet spells it."""

    def is_yes(c: str) -> Column:
        return F.coalesce(norm_lower(c) == "yes", F.lit(False))

    return (
        F.when(is_yes("assess_type_phase1"), F.lit("Phase 1"))
        .when(is_yes("assess_type_phase2"), F.lit("Phase 2"))
        .when(is_yes("assess_type_reassessment"), F.lit("Reassessment"))
    )


def assessment_sheet(df: DataFrame) -> DataFrame:
    length, fill = F.col("length_or_width_meters"), F.col("fill_depth_meters")
    long_, deep = length > LENGTH_LIMIT, fill > FILL_LIMIT

    def culvert_note(c: str, always: bool) -> Column:
        v = F.col(c)
        culvert = F.concat(F.lit(" Highway culvert ID "), v.cast("string"), F.lit("."))
        structure = F.concat(F.lit(" Highway structure ID "), v.cast("string"), F.lit("."))
        if always:
            return F.when(v > HIGHWAY_CULVERT_MIN_ID, culvert).when(v.isNotNull(), structure).otherwise(F.lit(""))
        return F.when(v > HIGHWAY_CULVERT_MIN_ID, culvert).otherwise(F.lit(""))

    comment = F.concat(
        F.trim(F.coalesce(F.col("assessment_comment"), F.lit(""))),
        F.when(long_, F.concat(F.lit(" Length "), _number_text(length), F.lit(" m."))).otherwise(F.lit("")),
        F.when(deep, F.concat(F.lit(" Fill depth "), _number_text(fill), F.lit(" m."))).otherwise(F.lit("")),
        culvert_note("moti_chris_culvert_id", True),
        culvert_note("moti_chris_culvert_id2", False),
        culvert_note("moti_chris_culvert_id3", False),
    )

    subtype = F.when(F.col("crossing_subtype") == "Ford", F.lit("Other")).otherwise(F.col("crossing_subtype"))
    return df.select(
        "assessment_id",
        sheet_phase().alias("phase"),
        replace_terms("stream_name", TRIBUTARY_RULES).alias("stream_name"),
        subtype.alias("crossing_subtype"),
        F.coalesce(F.col("resemble_channel_yes_no"), F.lit("No")).alias("resemble_channel_yes_no"),
        F.when(long_, F.lit(LENGTH_CLAMPED)).otherwise(length).alias("length_out"),
        F.when(deep, F.lit(FILL_CLAMPED)).otherwise(fill).alias("fill_out"),
        comment.alias("comment_out"),
        "date_time_start",
    )


def assessment_submission(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Provincial assessment sheet: clamped values with notes, phase, flags.

    The sheet is written as CSV sorted by phase then survey date.
    """
    sheet = assessment_sheet(distinct_assessments(spark, tables_dir))
    out = out_dir or job_dir(spark, "assessment_submission", tables_dir)
    write_csv_table(sheet, f"{out}/sheet", order=[F.col("phase").asc_nulls_last(), F.col("date_time_start"), F.col("assessment_id")])
    return sheet.drop("date_time_start")


# ---------------------------------------------------------------------------
# Counts, reconciliations and tracking
# ---------------------------------------------------------------------------


def _with_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = latest_model(spark, tables_dir).select(
        F.col("stream_crossing_id").alias("_model_id"), "watershed_group_code"
    )
    return left_join_nonnull(keyed_assessments(spark, tables_dir), model, ["official_id"], ["_model_id"])


def activity_counts_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessments of each phase per watershed group, plus a 'Total' row."""
    df = _with_group(spark, tables_dir).withColumn("phase", phase_of_source())
    agg = df.rollup("watershed_group_code").agg(
        F.count_if(F.col("phase") == 1).alias("n_phase1"),
        F.count_if(F.col("phase") == 2).alias("n_phase2"),
        F.count_if(F.col("phase") == 3).alias("n_reassessed"),
        F.count(F.lit(1)).alias("n_all"),
        F.grouping("watershed_group_code").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("watershed_group_code")).alias("watershed_group_code"),
        "n_phase1",
        "n_phase2",
        "n_reassessed",
        "n_all",
    )


def latest_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All model rows of the most recent model run."""
    return latest_model(spark, tables_dir)


def missing_from_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed official IDs that the latest model run does not contain."""
    ids = (
        keyed_assessments(spark, tables_dir)
        .where(F.col("official_id").isNotNull())
        .groupBy("official_id")
        .agg(F.count(F.lit(1)).alias("n_assessments"))
    )
    model = latest_model(spark, tables_dir).select(F.col("stream_crossing_id").alias("official_id"))
    return ids.join(model, "official_id", "left_anti")


def reconcile_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reference, official ID) pairs whose counts differ between the forms and the crosswalk."""
    a = (
        distinct_assessments(spark, tables_dir)
        .where(F.col("my_crossing_reference").isNotNull() & F.col("pscis_crossing_id").isNotNull())
        .groupBy(F.col("my_crossing_reference").alias("reference"), F.col("pscis_crossing_id").alias("official_id"))
        .agg(F.count(F.lit(1)).alias("n_a"))
    )
    b = (
        read_table(spark, tables_dir, "crossing_ids")
        .select(F.col("external_crossing_reference").alias("reference"), F.col("stream_crossing_id").alias("official_id"))
        .distinct()
        .withColumn("n_b", F.lit(1).cast("bigint"))
    )
    diff = a.join(b, ["reference", "official_id"], "full").select(
        "reference",
        "official_id",
        (F.coalesce(F.col("n_a"), F.lit(0)) - F.coalesce(F.col("n_b"), F.lit(0))).alias("d"),
    )
    return diff.where(F.col("d") != 0).select(
        "reference",
        "official_id",
        F.when(F.col("d") > 0, F.lit("assessments_only")).otherwise(F.lit("crosswalk_only")).alias("side"),
        F.abs(F.col("d")).cast("bigint").alias("n"),
    )


def site_tracking(spark: SparkSession, tables_dir: str, groups: list[str] | None = None) -> DataFrame:
    """Crossings assessed in two or more years within chosen watershed groups."""
    df = score_barriers(_with_group(spark, tables_dir)).where(
        F.col("site_id").isNotNull() & F.col("watershed_group_code").isNotNull()
    )
    if groups:
        df = df.where(F.col("watershed_group_code").isin(*groups))
    df = df.withColumn("priority", remediation_priority(F.col("barrier_result"), F.col("habitat_value")))
    latest = F.max(F.struct("date_time_start", "assessment_id", "priority", "watershed_group_code"))
    agg = df.groupBy("site_id").agg(
        F.array_sort(F.collect_set(F.year("date_time_start"))).alias("years"),
        F.count(F.lit(1)).alias("n_assessments"),
        latest.alias("_latest"),
    )
    return agg.where(F.size("years") >= 2).select(
        "site_id",
        F.col("_latest.watershed_group_code").alias("watershed_group_code"),
        "years",
        "n_assessments",
        F.col("_latest.priority").alias("latest_priority"),
    )


# Two-column card of an assessment, row by row: (left label, column),
# (right label, column).
CARD_LAYOUT = [
    (("Date", "date_time_start"), ("Crossing type", "crossing_type")),
    (("Stream", "stream_name"), ("Crossing subtype", "crossing_subtype")),
    (("Road", "road_name"), ("Diameter or span (m)", "diameter_or_span_meters")),
    (("Road km mark", "road_km_mark"), ("Length or width (m)", "length_or_width_meters")),
    (("UTM zone", "utm_zone"), ("Embedded", "continuous_embeddedment_yes_no")),
    (("Easting", "easting"), ("Embedment depth (m)", "average_depth_embededdment_meters")),
    (("Northing", "northing"), ("Resembles channel", "resemble_channel_yes_no")),
    (("Fill depth (m)", "fill_depth_meters"), ("Backwatered", "backwatered_yes_no")),
    (("Outlet drop (m)", "outlet_drop_meters"), ("Backwatered (%)", "percentage_backwatered")),
    (("Outlet pool depth (m)", "outlet_pool_depth_0_01m"), ("Culvert slope (%)", "culvert_slope_percent")),
    (("Channel width (m)", "downstream_channel_width_meters"), ("Stream slope (%)", "stream_slope")),
    (("Valley fill", "valley_fill"), ("Habitat value", "habitat_value")),
    (("Final score", "final_score"), ("Barrier result", "barrier_result")),
    (("Crew", "crew_members"), ("Comments", "assessment_comment")),
]


def crossing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assessment as rows of two label/value pairs, for report cards.

    The card is built inside each row (an array of row structs, then
    ``inline``), so no shuffle is needed.
    """
    df = score_barriers(distinct_assessments(spark, tables_dir))
    rows = [
        F.struct(
            F.lit(i).alias("card_row"),
            F.lit(left[0]).alias("label_left"),
            F.col(left[1]).cast("string").alias("value_left"),
            F.lit(right[0]).alias("label_right"),
            F.col(right[1]).cast("string").alias("value_right"),
        )
        for i, (left, right) in enumerate(CARD_LAYOUT, start=1)
    ]
    return df.select("assessment_id", F.inline(F.array(*rows)))
