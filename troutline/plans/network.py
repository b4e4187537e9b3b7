"""Stream-network habitat jobs: accessibility per species, habitat upstream of
crossings, habitat up to the next barriers, barrier chains, outlet paths and
catchment totals, plus the per-crossing habitat tables of the model output.

The network is given only as downstream pointers. Path quantities use
pointer doubling and upstream totals use Euler-tour prefix sums (see
``troutline.operators.network``), so the work grows as N log(depth).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.functions.numeric import round_half_even
from troutline.operators.joins import left_join_nonnull
from troutline.operators.rows import bounded_broadcast
from troutline.operators.stage import stage
from troutline.operators.network import (
    chain_below,
    euler_ranks,
    nearest_marked_below,
    path_to_outlet,
    subtree_sums,
    with_parent,
)
from troutline.plans.crossings import BARRIER_STATUSES, latest_model, latest_per_crossing, priced_assessments
from troutline.plans.habitat import chosen_cards, prepared_cards
from troutline.sources.tables import read_table
from troutline.sources.versions import stored_result

# A segment blocks passage when it is this long (m) and steeper than the
# species' access gradient, or has a fall higher than this (m).
BLOCKING_MIN_LENGTH_M = 100.0
BLOCKING_FALL_M = 5.0
# Channel gradient classes (fraction): (upper bound exclusive, label).
GRADIENT_CLASSES = [(0.05, "0-5"), (0.15, "5-15"), (0.20, "15-20")], "20+"
# Upstream habitat bins by gradient (fraction): (name, lower, upper exclusive).
UPSTREAM_GRADIENT_BINS = [
    ("km_0_3", 0.0, 0.03),
    ("km_3_5", 0.03, 0.05),
    ("km_5_8", 0.05, 0.08),
    ("km_8_15", 0.08, 0.15),
    ("km_15_22", 0.15, 0.22),
    ("km_22_30", 0.22, 0.30),
]
STREAM_EDGES = ["stream", "river"]
# Species whose habitat the crossing reports use (steelhead).
REPORT_SPECIES = "ST"


def latest_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species thresholds of the highest model run."""
    t = read_table(spark, tables_dir, "species_thresholds")
    return t.where(F.col("model_run_id") == t.select(F.max("model_run_id")).scalar())


def segment_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment with its parent, outlet, path length and path maxima."""
    seg = with_parent(read_table(spark, tables_dir, "stream_segments"))
    steep = F.when(F.col("length_m") >= BLOCKING_MIN_LENGTH_M, F.col("gradient"))
    paths = path_to_outlet(
        seg.select("segment_id", "parent", "length_m", "gradient", "fall_height_m"),
        sums={"path_m": F.col("length_m")},
        maxes={"path_max_steep": steep, "path_max_fall": F.col("fall_height_m")},
    )
    return seg.join(paths, "segment_id")


def network_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream segments with parent, outlet, path aggregates and Euler-tour ranks.

    This is the topology every network job needs; it is built once per
    version of the segment table and stored.
    """

    def build() -> DataFrame:
        p = segment_paths(spark, tables_dir)
        return p.join(euler_ranks(p.select("segment_id", "parent")), "segment_id")

    return stored_result(spark, tables_dir, "network_index", ["stream_segments"], build)


def _accessible(thr: float | Column) -> Column:
    steep_ok = F.coalesce(F.col("path_max_steep") <= F.lit(thr), F.col("path_max_steep").isNull())
    fall_ok = F.coalesce(F.col("path_max_fall") <= F.lit(BLOCKING_FALL_M), F.col("path_max_fall").isNull())
    return steep_ok & fall_ok


def segment_outlet_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet of every segment, and the segments and km below it."""
    p = network_index(spark, tables_dir)
    return p.select(
        "segment_id",
        "outlet_id",
        (F.col("n_path") - 1).cast("int").alias("depth"),
        ((F.col("path_m") - F.col("length_m")) / 1000.0).alias("km_to_outlet"),
    )


def accessible_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and species: accessible, spawning, rearing and gradient class.

    The species rows reach each segment as one array, a scalar subquery, so
    the per-species expansion needs no join.
    """
    species = latest_thresholds(spark, tables_dir)
    # One row per species, whatever the number of segments.
    species = species.select(F.array_sort(F.collect_list(F.struct("species_code", *[c for c in species.columns if c != "species_code"])))).scalar()
    g, w = F.col("gradient"), F.col("channel_width_m")
    steps, top = GRADIENT_CLASSES
    cls = F.when(g.isNull(), F.lit(None))
    for bound, label in steps:
        cls = cls.when(g < bound, F.lit(label))
    accessible = _accessible(F.col("t.access_gradient_max"))

    def suits(use: str) -> Column:
        fits = (g <= F.col(f"t.{use}_gradient_max")) & (w >= F.col(f"t.{use}_channel_width_min"))
        return accessible & F.coalesce(fits, F.lit(False))

    return network_index(spark, tables_dir).withColumn("t", F.explode(species)).select(
        "segment_id",
        "t.species_code",
        accessible.alias("accessible"),
        suits("spawn").alias("spawning"),
        suits("rear").alias("rearing"),
        cls.otherwise(F.lit(top)).alias("gradient_class"),
    )


def _report_threshold(spark: SparkSession, tables_dir: str, species: str = REPORT_SPECIES) -> float:
    row = latest_thresholds(spark, tables_dir).where(F.col("species_code") == species).first()
    if row is None:
        raise KeyError(f"no thresholds for species {species}")
    return row.access_gradient_max


def _habitat_values(p: DataFrame, thr: float) -> DataFrame:
    acc = _accessible(thr)
    stream = F.col("edge_type").isin(*STREAM_EDGES)
    km = F.col("length_m") / 1000.0
    g = F.col("gradient")
    vals = {"total_km": F.when(acc & stream, km).otherwise(0.0)}
    for name, lo, hi in UPSTREAM_GRADIENT_BINS:
        vals[name] = F.when(acc & stream & (g >= lo) & (g < hi), km).otherwise(0.0)
    area = F.coalesce(F.col("waterbody_area_ha"), F.lit(0.0))
    vals["lake_ha"] = F.when(acc & (F.col("edge_type") == "lake"), area).otherwise(0.0)
    vals["wetland_ha"] = F.when(acc & (F.col("edge_type") == "wetland"), area).otherwise(0.0)
    return p.withColumns(vals)


HABITAT_COLUMNS = ["total_km"] + [b[0] for b in UPSTREAM_GRADIENT_BINS] + ["lake_ha", "wetland_ha"]


def _model_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_model(spark, tables_dir).select("stream_crossing_id", "segment_id", "barrier_status")


def _clean(c: Column) -> Column:
    # Prefix-sum differences carry float noise far below a millimetre.
    return F.round(c, 9)


def upstream_habitat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessible steelhead km upstream of each crossing by gradient class, plus lake and wetland ha."""
    ranked = _habitat_values(network_index(spark, tables_dir), _report_threshold(spark, tables_dir))
    up = subtree_sums(ranked, HABITAT_COLUMNS)
    x = _model_crossings(spark, tables_dir)
    j = left_join_nonnull(x, up.withColumnRenamed("segment_id", "_sid"), ["segment_id"], ["_sid"])
    return j.select(
        "stream_crossing_id", *[_clean(F.coalesce(F.col(f"up_{c}"), F.lit(0.0))).alias(c) for c in HABITAT_COLUMNS]
    )


def barrier_network(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-segment habitat below the next barriers, and the latest-run crossings.

    For each segment ``s``: ``km_below`` is the accessible steelhead km on
    segments upstream of ``s`` that are not cut off by a barrier crossing on
    a segment between them and ``s``; ``n_up_barriers`` counts barrier
    crossings on segments strictly upstream of ``s``; ``barrier_below`` is
    the nearest barrier segment strictly downstream.
    """
    x = _model_crossings(spark, tables_dir)
    seg = stored_result(
        spark,
        tables_dir,
        "barrier_index",
        ["stream_segments", "modelled_crossings", "species_thresholds"],
        lambda: _build_barrier_network(spark, tables_dir, x),
    )
    return seg, x


def _build_barrier_network(spark: SparkSession, tables_dir: str, x: DataFrame) -> DataFrame:
    p = _habitat_values(network_index(spark, tables_dir), _report_threshold(spark, tables_dir))
    # Every segment is shuffled and stored below, with these columns only.
    p = p.select("segment_id", "parent", "outlet_id", "rank_down", "rank_up", "total_km")
    per_seg = (
        x.where(F.col("barrier_status").isin(*BARRIER_STATUSES))
        .groupBy("segment_id")
        .agg(F.count(F.lit(1)).alias("n_barriers"), F.array_sort(F.collect_list("stream_crossing_id")).alias("barrier_ids"))
    )
    p = p.join(per_seg, "segment_id", "left").withColumn("is_barrier", F.col("n_barriers").isNotNull())
    nb = nearest_marked_below(p.select("segment_id", "parent", "is_barrier"), F.col("is_barrier"))
    p = p.join(nb, "segment_id")
    region = p.where(F.col("marked_below").isNotNull()).groupBy(F.col("marked_below").alias("segment_id")).agg(
        F.sum("total_km").alias("region_km")
    )
    p = p.join(region, "segment_id", "left").withColumn(
        "region_km", F.when(F.col("is_barrier"), F.coalesce(F.col("region_km"), F.lit(0.0))).otherwise(F.lit(0.0))
    ).withColumn("n_barriers", F.coalesce(F.col("n_barriers"), F.lit(0)).cast("double"))
    p = p.transform(stage)
    up = subtree_sums(p, ["total_km", "region_km", "n_barriers"])
    seg = p.join(up, "segment_id").select(
        "segment_id",
        "parent",
        "is_barrier",
        "barrier_ids",
        "n_barriers",
        _clean(
            F.col("up_total_km") - F.col("up_region_km") + F.when(F.col("is_barrier"), F.col("region_km")).otherwise(0.0)
        ).alias("km_below"),
        (F.col("up_n_barriers") - F.col("n_barriers")).cast("bigint").alias("n_up_barriers"),
    )
    below = p.select("segment_id", "parent").join(
        nb.select(F.col("segment_id").alias("parent"), F.col("marked_below").alias("barrier_below")), "parent", "left"
    ).select("segment_id", "barrier_below")
    return seg.join(below, "segment_id")


def habitat_below_barriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessible km upstream of each crossing, stopping at the next barriers upstream."""
    seg, x = barrier_network(spark, tables_dir)
    s = seg.select(F.col("segment_id").alias("_sid"), "km_below", "n_up_barriers")
    j = left_join_nonnull(x, s, ["segment_id"], ["_sid"])
    return j.select(
        "stream_crossing_id",
        F.coalesce(F.col("km_below"), F.lit(0.0)).alias("km_below_upstream_barriers"),
        F.coalesce(F.col("n_up_barriers"), F.lit(0)).cast("bigint").alias("n_upstream_barriers"),
    )


def barrier_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barrier crossings below each crossing, nearest first, with habitat per barrier."""
    seg, x = barrier_network(spark, tables_dir)
    bar = seg.where(F.col("is_barrier")).select(
        F.col("segment_id").alias("node"),
        F.col("barrier_below").alias("up"),
        F.col("barrier_ids").alias("items"),
        (F.col("n_barriers") * F.col("km_below")).alias("total"),
    )
    chains = chain_below(bar, "items", "total")
    s = seg.select(F.col("segment_id").alias("_sid"), "km_below", "n_up_barriers", "barrier_below")
    j = left_join_nonnull(x, s, ["segment_id"], ["_sid"])
    j = left_join_nonnull(j, chains.withColumnRenamed("node", "_node"), ["barrier_below"], ["_node"])
    chain = F.coalesce(F.col("chain"), F.array().cast("array<bigint>"))
    n_down = F.size(chain)
    km = F.coalesce(F.col("km_below"), F.lit(0.0))
    return j.select(
        "stream_crossing_id",
        chain.alias("downstream_barriers"),
        n_down.cast("int").alias("n_downstream"),
        F.coalesce(F.col("n_up_barriers"), F.lit(0)).cast("bigint").alias("n_upstream"),
        _clean((km + F.coalesce(F.col("chain_total"), F.lit(0.0))) / (n_down + 1)).alias("habitat_per_barrier"),
    )


def reconnection_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and habitat gained when a barrier and every barrier below it are fixed.

    Fish reach a crossing only past all barriers between it and the outlet, so
    costs add up along that path. The habitat reopened is what lies between
    each fixed barrier and the next barriers above it.
    """
    seg, x = barrier_network(spark, tables_dir)
    barriers = x.where(F.col("barrier_status").isin(*BARRIER_STATUSES))
    costs = latest_per_crossing(priced_assessments(spark, tables_dir), ["cost_est_1000s"]).select(
        F.col("official_id").alias("stream_crossing_id"), "cost_est_1000s"
    )
    per_segment = barriers.join(costs, "stream_crossing_id", "left").groupBy("segment_id").agg(
        F.count(F.lit(1)).cast("double").alias("barriers"),
        F.count_if(F.col("cost_est_1000s").isNull()).cast("double").alias("unpriced"),
        F.coalesce(F.sum("cost_est_1000s"), F.lit(0.0)).alias("cost"),
    )
    tree = per_segment.join(seg.select("segment_id", F.col("barrier_below").alias("parent"), "km_below"), "segment_id", "left")
    paths = path_to_outlet(tree, {c: F.col(c) for c in ["barriers", "unpriced", "cost", "km_below"]}, {})
    km = _clean(F.coalesce("km_below", F.lit(0.0)))
    priced = (F.col("unpriced") == 0) & (F.col("cost") != 0)
    return barriers.join(paths, "segment_id").select(
        "stream_crossing_id",
        F.col("barriers").cast("long").alias("n_to_fix"),
        F.col("unpriced").cast("long").alias("n_unpriced"),
        F.col("cost").alias("known_cost_1000s"),
        km.alias("km_reopened"),
        F.when(priced, km * 1000.0 / F.col("cost")).alias("gain_m_per_1000"),
    )


def upstream_catchment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drainage area above each crossing, with the segments, stream length and open water in it.

    The area is that of the distinct elevation cells, a hectare each, that
    drain to the crossing's segment or one upstream of it. Every upstream
    segment counts whatever its accessibility: the catchment, not the habitat.
    """
    cells = read_table(spark, tables_dir, "elevation_cells").where(F.col("segment_id").isNotNull())
    area = cells.dropDuplicates(["cell_id"]).groupBy("segment_id").agg(F.count(F.lit(1)).cast("double").alias("area_ha"))
    p = network_index(spark, tables_dir).join(area, "segment_id", "left").withColumns(
        {
            "area_ha": F.coalesce("area_ha", F.lit(0.0)),
            "one": F.lit(1.0),
            "km": F.col("length_m") / 1000.0,
            "water_ha": F.coalesce(F.col("waterbody_area_ha"), F.lit(0.0)),
        }
    )
    up = subtree_sums(p, ["area_ha", "one", "km", "water_ha"]).withColumnRenamed("segment_id", "_sid")
    j = left_join_nonnull(_model_crossings(spark, tables_dir), up, ["segment_id"], ["_sid"])
    return j.select(
        "stream_crossing_id",
        (F.coalesce(F.round("up_area_ha"), F.lit(0.0)) / 100).alias("drainage_area_km2"),
        F.coalesce(F.col("up_one"), F.lit(0.0)).cast("bigint").alias("n_upstream_segments"),
        _clean(F.coalesce(F.col("up_km"), F.lit(0.0))).alias("upstream_length_km"),
        _clean(F.coalesce(F.col("up_water_ha"), F.lit(0.0))).alias("waterbody_area_ha"),
    )


# ---------------------------------------------------------------------------
# Per-crossing habitat tables of the model output
# ---------------------------------------------------------------------------

GAIN_METRICS = ["st_network", "bt_network"]
LONG_HABITAT_METRICS = ["st_spawning_km", "st_rearing_km", "bt_spawning_km", "bt_rearing_km"]


def remediation_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential habitat, gain below the next barriers and the gain as a percent."""
    m = latest_model(spark, tables_dir)
    sp = {
        metric: F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"{metric}_km").alias("potential_km"),
            F.col(f"{metric.split('_')[0]}_belowupstrbarriers_network_km").alias("gain_km"),
        )
        for metric in GAIN_METRICS
    }
    long = m.select("stream_crossing_id", F.inline(F.array(*sp.values())))
    pot = F.col("potential_km")
    pct = F.when(pot.isNotNull() & (pot != 0), round_half_even(F.col("gain_km") * 100.0 / pot, 0))
    return long.select("stream_crossing_id", "metric", "potential_km", "gain_km", pct.cast("int").alias("percent"))


def habitat_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spawning and rearing km per crossing as name/value rows; rounded first, then kept when positive."""
    m = latest_model(spark, tables_dir)
    long = m.unpivot("stream_crossing_id", LONG_HABITAT_METRICS, "metric", "value_km")
    long = long.withColumn("value_km", round_half_even(F.col("value_km"), 1))
    return long.where(F.col("value_km") > 0)


# ---------------------------------------------------------------------------
# Channel width for segments without a surveyed site
# ---------------------------------------------------------------------------

# Surveyed segments that the common line counts for in each watershed group's fit.
POOLED_WEIGHT = 5.0


def surveyed_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean surveyed channel width per stream segment.

    Upstream and downstream site cards (not electrofishing units), one card
    per normalised key, are placed on the segment of the crossing named in
    their key (latest model run). Returns ``segment_id, observed_width_m,
    n_cards``.
    """
    cards = (
        chosen_cards(prepared_cards(spark, tables_dir))
        .where(F.col("ef").isNull() & F.col("location").isin("us", "ds") & (F.col("channel_width_avg") > 0))
        .select(F.col("site").alias("stream_crossing_id"), "channel_width_avg")
    )
    model = latest_model(spark, tables_dir).select("stream_crossing_id", "segment_id")
    return (
        cards.join(model, "stream_crossing_id")
        .groupBy("segment_id")
        .agg(F.avg("channel_width_avg").alias("observed_width_m"), F.count(F.lit(1)).alias("n_cards"))
    )


def _fit_sums(train: DataFrame, by: list[str]) -> DataFrame:
    """The sums of a least-squares line of ``y`` on ``x`` per group."""
    x, y = F.col("x"), F.col("y")
    return train.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")
    )


def power_fits(train: DataFrame, group: str, pooled_weight: float) -> tuple[DataFrame, tuple[float | None, float]]:
    """``group, n_fit, log_coef, exponent`` of each group, and the same line for a group without rows.

    Each group's line is fitted to its own rows and to ``pooled_weight`` more
    that are spread like the rows of all groups together. A group with few
    rows thus keeps close to the common line and leaves it row by row.
    Without any variation in ``x`` the exponent is 0.
    """
    everything = _fit_sums(train, []).first()
    if not everything["n"]:
        return _fit_sums(train, [group]).selectExpr(group, "n AS n_fit", "NULL AS log_coef", "0D AS exponent"), (None, 0.0)
    common = {c: everything[c] / everything["n"] for c in ("sx", "sy", "sxx", "sxy")}

    def line(n, sx, sy, sxx, sxy):
        spread = sxx - sx * sx / n
        return spread, sxy - sx * sy / n

    total = {c: F.col(c) + pooled_weight * v for c, v in common.items()} | {"n": F.col("n") + pooled_weight}
    spread, slope = line(**total)
    exponent = F.when(spread > 1e-9 * F.greatest(total["sxx"], F.lit(1.0)), slope / spread).otherwise(0.0)
    fits = _fit_sums(train, [group]).select(
        group, F.col("n").alias("n_fit"), ((total["sy"] - exponent * total["sx"]) / total["n"]).alias("log_coef"), exponent.alias("exponent")
    )
    spread, slope = line(1, **common)
    b = slope / spread if spread > 1e-9 * max(common["sxx"], 1.0) else 0.0
    return fits, (common["sy"] - b * common["sx"], b)


def channel_width_model(spark: SparkSession, tables_dir: str, pooled_weight: float = POOLED_WEIGHT) -> DataFrame:
    """Predicted bankfull channel width of every stream or river segment with no surveyed site.

    Channel width grows as a power of drainage size, ``width = a * size^b``.
    Drainage size is the length of the network upstream of a segment,
    itself included (an Euler-tour subtree sum, so no ancestor pairs are
    built). ``ln(width)`` is regressed on ``ln(km)`` over the surveyed segments
    of each watershed group, drawn towards the line of all groups as
    ``power_fits`` says. ``n_fit_segments`` counts the group's own. Lakes and
    wetlands have no channel and are not predicted.
    """
    idx = network_index(spark, tables_dir).withColumn("km", F.col("length_m") / 1000.0)
    up = subtree_sums(idx, ["km"])
    seg = idx.select("segment_id", "watershed_group_code", "edge_type", "stream_order").join(up, "segment_id")
    # Stored once: the fits and the predictions both read it.
    seg = stage(seg.withColumn("upstream_km", _clean(F.col("up_km"))).drop("up_km"), "widths")
    observed = stage(surveyed_widths(spark, tables_dir), "widths")
    train = seg.join(observed, "segment_id").where(F.col("upstream_km") > 0).select(
        "watershed_group_code", F.ln("upstream_km").alias("x"), F.ln("observed_width_m").alias("y")
    )
    fits, (common_a, common_b) = power_fits(train, "watershed_group_code", pooled_weight)
    targets = seg.where(F.col("edge_type").isin(*STREAM_EDGES) & (F.col("upstream_km") > 0)).join(
        observed.select("segment_id"), "segment_id", "left_anti"
    )
    a = F.coalesce("log_coef", F.lit(common_a).cast("double"))
    b = F.coalesce("exponent", F.lit(common_b))
    return targets.join(bounded_broadcast(fits), "watershed_group_code", "left").select(
        "segment_id",
        "watershed_group_code",
        "stream_order",
        "upstream_km",
        F.exp(a + b * F.ln("upstream_km")).alias("predicted_width_m"),
        F.coalesce("n_fit", F.lit(0)).cast("bigint").alias("n_fit_segments"),
        b.alias("exponent"),
    )
