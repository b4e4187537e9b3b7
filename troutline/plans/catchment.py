"""Ground above each crossing: catchment area, elevation and aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.operators.network import subtree_sums, upstream_ranked_values
from troutline.operators.stage import stage
from troutline.plans.crossings import latest_model
from troutline.plans.network import network_index
from troutline.sources.tables import CELL_M, read_table

ASPECTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def catchment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, elevation and aspect of the catchment above each crossing of the latest model run."""
    return catchments(spark, tables_dir, latest_model(spark, tables_dir))


def catchments(spark: SparkSession, tables_dir: str, crossings: DataFrame) -> DataFrame:
    """Catchment statistics of some modelled ``crossings``.

    The catchment is every elevation cell that drains to the crossing's segment
    or one upstream. ``elev_p60`` is the height with 60 % of the cells above
    it. ``aspect`` is the direction that most cells face, ties to the first
    clockwise from north. ``elev_site`` is the height of the crossing's own cell.
    """
    cells = read_table(spark, tables_dir, "elevation_cells")
    sector = F.floor(F.pmod(F.col("aspect_degrees") + 22.5, F.lit(360.0)) / 45).cast("int")
    drained = cells.where(F.col("segment_id").isNotNull()).dropDuplicates(["cell_id"])
    counts = stage(
        drained.groupBy("segment_id", F.col("elevation_m").alias("value"), sector.alias("sector")).agg(F.count(F.lit(1)).alias("n")),
        "cells",
    )
    per_segment = counts.groupBy("segment_id").agg(
        F.sum("n").alias("cells"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("heights"),
        *[F.sum(F.when(F.col("sector") == i, F.col("n"))).alias(a) for i, a in enumerate(ASPECTS)],
    )
    tour = network_index(spark, tables_dir).select("segment_id", "outlet_id", "rank_down", "rank_up")
    totals = ["cells", "heights", *ASPECTS]
    above = subtree_sums(tour.join(per_segment, "segment_id", "left"), totals)
    asked = crossings.select("segment_id").distinct().join(above, "segment_id")
    asked = stage(asked.select("segment_id", *[F.round(f"up_{c}").cast("long").alias(c) for c in totals]), "catchments")

    # Ranks of the cells that decide each figure; 0.4 (n - 1) is kept in fifths.
    last = F.col("heights") - 1
    places = {
        "low": F.lit(0).cast("long"),
        "mid_a": F.floor(last / 2),
        "mid_b": F.ceil(last / 2),
        "p60_a": F.floor(last * 2 / 5),
        "p60_b": F.ceil(last * 2 / 5),
        "high": last,
    }
    wanted = asked.where("heights > 0").join(tour, "segment_id").select(
        "segment_id", "outlet_id", "rank_down", "rank_up", F.explode(F.array_distinct(F.array(*places.values()))).alias("k")
    )
    known = counts.where("value is not null").groupBy("segment_id", "value").agg(F.sum("n").alias("n"))
    items = known.join(tour, "segment_id").select("outlet_id", F.col("rank_down").alias("r"), "value", "n")
    ends = counts.agg(F.min("value").alias("low"), F.max("value").alias("high")).first()
    heights = upstream_ranked_values(items, wanted, ends["low"] or 0, ends["high"] or 0)
    # At most six heights per segment.
    heights = heights.groupBy("segment_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("at"))
    h = {name: F.col("at")[place] for name, place in places.items()}
    fifths = F.pmod(last * 2, F.lit(5))
    most = F.greatest(*ASPECTS)
    stats = asked.join(heights, "segment_id", "left").select(
        "segment_id",
        F.col("cells").alias("area_ha"),
        h["low"].cast("int").alias("elev_min"),
        h["high"].cast("int").alias("elev_max"),
        F.bround((h["mid_a"] + h["mid_b"]) / 2).cast("int").alias("elev_median"),
        F.bround(h["p60_a"] + fifths * (h["p60_b"] - h["p60_a"]) / 5).cast("int").alias("elev_p60"),
        F.when(most > 0, F.get(F.lit(ASPECTS), F.array_position(F.array(*ASPECTS), most).cast("int") - 1)).alias("aspect"),
    )

    corner = [(F.floor(F.col(c) / CELL_M) * CELL_M).alias(n) for c, n in (("utm_easting", "cell_x"), ("utm_northing", "cell_y"))]
    ground = cells.groupBy("utm_zone", "cell_x", "cell_y").agg(F.min("elevation_m").alias("elev_site"))
    placed = crossings.select("stream_crossing_id", "segment_id", "utm_zone", *corner)
    return (
        placed.join(ground, ["utm_zone", "cell_x", "cell_y"], "left")
        .join(stats, "segment_id", "left")
        .select(
            "stream_crossing_id",
            F.coalesce("area_ha", F.lit(0).cast("long")).alias("area_ha"),
            *["elev_site", "elev_min", "elev_max", "elev_median", "elev_p60", "aspect"],
        )
    )
