"""Spatial jobs: projections, watershed membership, bounding boxes, species by
watershed, nearest modelled crossing and road tenure near field points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.functions.geo import lonlat_to_albers, lonlat_to_utm, utm_to_lonlat
from troutline.functions.keys import clean_site_key
from troutline.operators.rows import bounded_broadcast
from troutline.functions.text import norm_lower
from troutline.operators.spatial import (
    by_place,
    in_box,
    length_in_polygons,
    line_segments,
    lines_near_points,
    nearest_join,
    piece_meets_box,
    point_in_polygon_join,
    range_extents,
    signed_area,
)
from troutline.plans.crossings import distinct_assessments, latest_model
from troutline.plans.fish import keyed_fish
from troutline.plans.habitat import site_cards
from troutline.sources.tables import CELL_M, read_table
from troutline.sources.versions import stored_result


def project_to_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WGS84 longitude/latitude of every assessment and site card."""
    a = distinct_assessments(spark, tables_dir).select(
        F.lit("assessment").alias("kind"),
        F.col("assessment_id").alias("id"),
        F.lit(None).cast("string").alias("local_name"),
        utm_to_lonlat("utm_zone", "easting", "northing").alias("ll"),
    )
    s = site_cards(spark, tables_dir).select(
        F.lit("site").alias("kind"),
        F.lit(None).cast("bigint").alias("id"),
        "local_name",
        utm_to_lonlat("utm_zone", "utm_easting", "utm_northing").alias("ll"),
    )
    return a.unionByName(s).select("kind", "id", "local_name", F.col("ll.lon").alias("lon"), F.col("ll.lat").alias("lat"))


def photo_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTM zone, easting and northing recomputed from photo GPS positions."""
    p = read_table(spark, tables_dir, "photo_files").where(
        F.col("gps_latitude").isNotNull() & F.col("gps_longitude").isNotNull()
    )
    u = lonlat_to_utm("gps_longitude", "gps_latitude")
    return p.select("path", u.alias("u")).select("path", "u.utm_zone", "u.easting", "u.northing")


POSITION = ["utm_zone", "utm_easting", "utm_northing"]


def _placed_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site cards with every watershed polygon that holds their position.

    The grid join runs once per distinct position; cards without a complete
    position lie in no polygon.
    """
    cards = site_cards(spark, tables_dir)
    places = cards.select(*POSITION).dropna().distinct().withColumn("_place", F.xxhash64(*POSITION))
    polys = read_table(spark, tables_dir, "watershed_areas")
    pairs = point_in_polygon_join(places, polys, "_place", "watershed_group_code", "utm_easting", "utm_northing")
    return cards.join(places.join(pairs, "_place").drop("_place"), POSITION)


def sites_in_watersheds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site card with every watershed-group polygon that contains it."""
    return _placed_cards(spark, tables_dir).select("local_name", "date_time_start", "watershed_group_code")


def watershed_bbox_filter(spark: SparkSession, tables_dir: str, group: str = "MORR") -> DataFrame:
    """Site cards inside the bounding box of one watershed group (edges included)."""
    pts = (
        read_table(spark, tables_dir, "watershed_areas")
        .where(F.col("watershed_group_code") == group)
        .select("utm_zone", F.explode(F.flatten("boundary")).alias("p"))
    )
    box = pts.groupBy("utm_zone").agg(
        F.min("p.x").alias("x0"), F.max("p.x").alias("x1"), F.min("p.y").alias("y0"), F.max("p.y").alias("y1")
    )
    cards = site_cards(spark, tables_dir)
    inside = (
        (F.col("utm_easting") >= F.col("x0"))
        & (F.col("utm_easting") <= F.col("x1"))
        & (F.col("utm_northing") >= F.col("y0"))
        & (F.col("utm_northing") <= F.col("y1"))
    )
    # One box row per zone of a single polygon: bounded by construction.
    return cards.join(F.broadcast(box), "utm_zone").where(inside).select("local_name", "date_time_start")


def _stored_places(spark: SparkSession, tables_dir: str, name: str, rows) -> tuple[DataFrame, DataFrame]:
    """A table kept by place, and what its ranges cover; built anew when the table changes."""
    placed = stored_result(spark, tables_dir, f"{name}_by_place", [name], lambda: by_place(rows()), by=("_part",))
    return placed, stored_result(spark, tables_dir, f"{name}_extents", [name], lambda: range_extents(placed))


def region_features(spark: SparkSession, tables_dir: str, group: str = "MORR") -> DataFrame:
    """Roads and elevation cells that overlap the bounding box of one watershed group.

    A road counts if any point of its line lies in the box. Both tables are
    stored along a space-filling curve, so a region reads a small share of them.
    """

    def roads() -> DataFrame:
        line = F.filter("line", lambda p: p["x"].isNotNull() & p["y"].isNotNull())
        x, y = F.transform(line, lambda p: p["x"]), F.transform(line, lambda p: p["y"])
        extent = {"x0": F.array_min(x), "y0": F.array_min(y), "x1": F.array_max(x), "y1": F.array_max(y)}
        return read_table(spark, tables_dir, "road_lines").select("road_id", "utm_zone", "line").withColumns(extent)

    def cells() -> DataFrame:
        corner = read_table(spark, tables_dir, "elevation_cells").dropDuplicates(["cell_id"])
        x, y = F.col("cell_x").cast("double"), F.col("cell_y").cast("double")
        return corner.select("cell_id", "utm_zone", x.alias("x0"), y.alias("y0"), (x + CELL_M).alias("x1"), (y + CELL_M).alias("y1"))

    point = F.explode(F.flatten("boundary"))
    corners = read_table(spark, tables_dir, "watershed_areas").where(F.col("watershed_group_code") == group)
    boxes = corners.select("utm_zone", point.alias("p")).groupBy("utm_zone").agg(F.min("p.x"), F.min("p.y"), F.max("p.x"), F.max("p.y"))
    placed_roads, placed_cells = _stored_places(spark, tables_dir, "road_lines", roads), _stored_places(spark, tables_dir, "elevation_cells", cells)
    out = spark.createDataFrame([], "kind string, id bigint")
    # One box per zone of a single polygon.
    for zone, *box in boxes.collect():
        pieces = line_segments(in_box(*placed_roads, zone, box), "road_id", "line").where(piece_meets_box(box))
        inside = in_box(*placed_cells, zone, box).where((F.col("x1") > box[0]) & (F.col("y1") > box[1]))
        out = out.unionByName(pieces.select(F.lit("road").alias("kind"), F.col("road_id").alias("id")).distinct())
        out = out.unionByName(inside.select(F.lit("cell").alias("kind"), F.col("cell_id").alias("id")))
    return out


def albers_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assessment and latest-run crossing on one equal-area grid (EPSG:3005)."""
    a = distinct_assessments(spark, tables_dir).select(
        F.lit("assessment").alias("kind"), F.col("assessment_id").alias("id"), utm_to_lonlat("utm_zone", "easting", "northing").alias("ll")
    )
    c = latest_model(spark, tables_dir).select(
        F.lit("crossing").alias("kind"), F.col("stream_crossing_id").alias("id"), utm_to_lonlat(*POSITION).alias("ll")
    )
    return a.unionByName(c).select("kind", "id", lonlat_to_albers("ll.lon", "ll.lat").alias("at")).select("kind", "id", "at.x", "at.y")


def species_presence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species by watershed group 'Yes' matrix of fish caught at placed site cards.

    Fish are reduced to distinct (site key, species) pairs before meeting
    the site cards, so a heavily fished unit adds one row per species.
    """
    fish = (
        keyed_fish(spark, tables_dir, copies=True)
        .where(~F.col("is_nfc") & F.col("species_lc").isNotNull() & F.col("local_name_clean").isNotNull())
        .select("local_name_clean", F.col("species_lc").alias("species"))
        .distinct()
    )
    polys = read_table(spark, tables_dir, "watershed_areas")
    placed = (
        _placed_cards(spark, tables_dir)
        .select(clean_site_key("local_name").alias("local_name_clean"), "watershed_group_code")
        .distinct()
    )
    pairs = fish.join(placed, "local_name_clean").select("species", "watershed_group_code").distinct()
    # Pivot labels: the watershed codes of the polygon table (a fixed, small table).
    codes = [r.watershed_group_code for r in polys.select("watershed_group_code").collect()]
    wide = pairs.groupBy("species").pivot("watershed_group_code", codes).agg(F.first(F.lit("Yes")))
    return wide.select("species", *[F.col(c).cast("string").alias(c) for c in codes])


def nearest_modelled_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest latest-run modelled crossing of each assessment, in the same UTM zone."""
    a = distinct_assessments(spark, tables_dir).where(
        F.col("utm_zone").isNotNull() & F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    pts = a.select("assessment_id", "utm_zone", F.col("easting").alias("px"), F.col("northing").alias("py"))
    tg = latest_model(spark, tables_dir).select(
        F.col("stream_crossing_id").alias("nearest_crossing_id"),
        "utm_zone",
        F.col("utm_easting").alias("tx"),
        F.col("utm_northing").alias("ty"),
    )
    return nearest_join(pts, tg, "assessment_id", "nearest_crossing_id").select(
        "assessment_id", "nearest_crossing_id", "distance_m"
    )


ROAD_SEARCH_CUTOFF_M = 30.0


def road_tenure_nearby(
    spark: SparkSession,
    tables_dir: str,
    short_names: DataFrame | None = None,
    cutoff_m: float = ROAD_SEARCH_CUTOFF_M,
    k: int | None = None,
) -> DataFrame:
    """Tenure holder and map label of active roads near each assessed crossing.

    Each assessment (copies collapsed) gets one row per ``ACTIVE`` road that
    passes strictly closer than ``cutoff_m`` metres, nearest first in
    ``road_rank``; ``k`` keeps only the nearest few. ``road_tenure`` is the
    holder and the map label. ``short_names`` (``client_name``,
    ``short_name``) replaces registered holder names, compared without case
    and padding. An assessment with no such road, or without coordinates,
    keeps one row with nulls.
    """
    pts = distinct_assessments(spark, tables_dir).select(
        "assessment_id", "pscis_crossing_id", "my_crossing_reference", "utm_zone", "easting", "northing"
    )
    roads = read_table(spark, tables_dir, "road_lines").where(F.col("life_cycle_status_code") == "ACTIVE")
    roads = roads.dropDuplicates(["road_id"])
    near = lines_near_points(
        pts.select("assessment_id", "utm_zone", F.col("easting").alias("px"), F.col("northing").alias("py")),
        roads.select("road_id", "utm_zone", F.col("line").alias("vertices")),
        "assessment_id",
        "road_id",
        cutoff_m,
        k,
    )
    named = near.join(roads.select("road_id", "client_name", "map_label"), "road_id")
    holder = F.trim("client_name")
    if short_names is not None:
        names = short_names.select(norm_lower("client_name").alias("_holder"), "short_name").dropDuplicates(["_holder"])
        named = named.join(names, norm_lower("client_name") == F.col("_holder"), "left")
        holder = F.coalesce("short_name", holder)
    named = named.select(
        "assessment_id",
        "road_id",
        "client_name",
        "map_label",
        "distance_m",
        F.col("line_rank").cast("int").alias("road_rank"),
        F.concat_ws(" ", holder, F.col("map_label")).alias("road_tenure"),
    )
    return pts.drop("utm_zone", "easting", "northing").join(named, "assessment_id", "left")


def road_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, length of active roads and crossings of each watershed group.

    Roads count as far as they lie inside, so a road that crosses a border
    adds to both sides and splitting it changes nothing.
    """
    areas = read_table(spark, tables_dir, "watershed_areas")
    roads = read_table(spark, tables_dir, "road_lines").where(F.col("life_cycle_status_code") == "ACTIVE")
    inside = length_in_polygons(line_segments(roads, "road_id", "line"), areas, "watershed_group_code")
    model = latest_model(spark, tables_dir).select("stream_crossing_id", "utm_zone", "utm_easting", "utm_northing")
    held = point_in_polygon_join(model, areas, "stream_crossing_id", "watershed_group_code", "utm_easting", "utm_northing")
    crossings = held.groupBy("watershed_group_code").agg(F.count(F.lit(1)).alias("n_crossings"))
    sizes = F.transform("boundary", lambda ring, i: F.when(i == 0, 1).otherwise(-1) * F.abs(signed_area(ring)))
    area = F.aggregate(sizes, F.lit(0.0), lambda total, size: total + size) / 1e6
    # Sums of parts to the left and right of edges leave noise below a micrometre.
    km = F.coalesce(F.round(F.col("length_m") / 1000, 9), F.lit(0.0))
    return (
        areas.join(inside, "watershed_group_code", "left")
        .join(crossings, "watershed_group_code", "left")
        .select("watershed_group_code", area.alias("area_km2"), km.alias("road_km"), F.coalesce("n_crossings", F.lit(0)).alias("n_crossings"))
        .withColumn("km_per_km2", F.when(F.col("area_km2") != 0, F.col("road_km") / F.col("area_km2")))
    )
