"""Grid-keyed spatial joins on plain coordinate columns.

Spark has no spatial index, and a spatial predicate in a join condition
becomes a nested loop. Both joins here turn the search into an equi-join on
grid cells, then apply the exact test to the few candidates that share a
cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troutline.operators.ordered import ordered_rows
from troutline.operators.rows import bounded_broadcast
from troutline.operators.stage import stage, stage_counting


def polygon_edges(polygons: DataFrame, id_col: str, rings_col: str = "boundary") -> DataFrame:
    """One row per polygon edge: ``(id, zone, x1, y1, x2, y2)`` over every ring."""
    rings = polygons.select(id_col, "utm_zone", F.explode(rings_col).alias("ring"))
    pts = rings.select(
        id_col,
        "utm_zone",
        F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring")).alias("b")).alias("e"),
    )
    return pts.select(id_col, "utm_zone", F.explode("e").alias("e")).select(
        id_col,
        "utm_zone",
        F.col("e.a.x").alias("x1"),
        F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"),
        F.col("e.b.y").alias("y2"),
    )


def point_in_polygon_join(
    points: DataFrame,
    polygons: DataFrame,
    point_id: str,
    polygon_id: str,
    x: str,
    y: str,
    band: float = 1000.0,
) -> DataFrame:
    """Pairs ``(point_id, polygon_id)`` where the point lies in the polygon.

    Inside means an odd number of ring crossings by a ray towards +x (so
    holes are excluded), or lying on any edge (boundary points count).
    Edges are cut into horizontal bands of ``band`` metres; a point only
    meets the edges of its own band in its own UTM zone. The edge table
    grows with polygon detail, not with the points, and is broadcast only
    after its size is checked.
    """
    edges = polygon_edges(polygons, polygon_id)
    edges = edges.withColumn(
        "_band",
        F.explode(
            F.sequence(
                F.floor(F.least("y1", "y2") / band).cast("long"),
                F.floor(F.greatest("y1", "y2") / band).cast("long"),
            )
        ),
    )
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col("utm_zone").isNotNull()).select(
        point_id, F.col("utm_zone").alias("_zone"), F.col(x).alias("_px"), F.col(y).alias("_py"),
        F.floor(F.col(y) / band).cast("long").alias("_band"),
    )
    e = bounded_broadcast(edges.withColumnRenamed("utm_zone", "_zone"), 2_000_000)
    j = pts.join(e, ["_zone", "_band"])
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    x_at = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    crosses = straddles & (px < x_at)
    cross_product = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on_edge = (
        (cross_product == 0)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    agg = j.groupBy(point_id, polygon_id).agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("_n"), F.max(on_edge).alias("_on")
    )
    return agg.where((F.col("_n") % 2 == 1) | F.col("_on")).select(point_id, polygon_id)


def nearest_join(points: DataFrame, targets: DataFrame, point_id: str, target_id: str) -> DataFrame:
    """Exact nearest target per point by planar distance, within the same zone.

    Exact duplicates are searched once, so many rows at one position never
    multiply the candidate pairs of a grid block: targets at one position
    keep the smallest id (the tie-break below), and points at one position
    share one search whose result is joined back to each of them. Both are
    stored once for the steps of the search. Points without a position, or in a
    zone without targets, get nulls. See ``_nearest_by_grid`` for the search.
    """
    have = F.col("utm_zone").isNotNull() & F.col("tx").isNotNull() & F.col("ty").isNotNull()
    tg = stage(targets.where(have).groupBy("utm_zone", "tx", "ty").agg(F.min(target_id).alias(target_id)), "targets")
    pos = F.struct("utm_zone", "px", "py")
    located = F.col("utm_zone").isNotNull() & F.col("px").isNotNull() & F.col("py").isNotNull()
    distinct_pos = stage(points.where(located).select("utm_zone", "px", "py").distinct(), "positions").withColumn("_pos", pos)
    found = _nearest_by_grid(distinct_pos, tg, "_pos", target_id)
    keyed = points.select(point_id, F.when(located, pos).alias("_pos"))
    return keyed.join(found.hint("merge"), "_pos", "left").select(point_id, target_id, "distance_m")


# A cell of the pyramid with so few targets is searched, not parted further.
_LEAF_TARGETS = 16
# Levels down to which all cells together stay under 4,400 for each zone.
_COARSE_LEVELS = 3


def _nearest_by_grid(points: DataFrame, targets: DataFrame, point_id: str, target_id: str) -> DataFrame:
    """Exact nearest target per point by planar distance, within the same zone.

    ``points`` has ``(point_id, utm_zone, px, py)``, ``targets`` has
    ``(target_id, utm_zone, tx, ty)``. Ties go to the smaller target id; points
    whose zone has no target are left out.

    Joins with tables that grow are merge joins: such tables are many times
    smaller on disk than as a lookup table that Spark's driver would send out.
    """
    cells, held, cell = cells_to_search(points, targets, point_id, target_id)
    d = F.sqrt((F.col("px") - F.col("tx")) ** 2 + (F.col("py") - F.col("ty")) ** 2)
    return (
        cells.select(point_id, "px", "py", *cell)
        .join(held.hint("merge"), cell)
        .groupBy(point_id)
        .agg(F.min(F.struct(d.alias("d"), F.col(target_id).alias("t"))).alias("b"))
        .select(point_id, F.col("b.t").alias(target_id), F.col("b.d").alias("distance_m"))
    )


def cells_to_search(
    points: DataFrame, targets: DataFrame, point_id: str, target_id: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """The few cells that may hold each point's nearest target, with ``n`` targets each.

    Also returns the targets under every cell that holds them, and the columns
    that name a cell. The targets form a pyramid of non-empty cells, each with
    up to 4 x 4 parts. The smallest cell around a point that holds a target
    gives a first bound on its distance. Of the cells nearby, only those within
    the bound stay; crowded ones are opened round by round, and one target of
    each part tightens the bound. So neither a far-off point nor a dense cluster
    meets many targets. Each round is staged, and a lost executor only costs
    that round.
    """
    wanted = points.select(point_id, "utm_zone", "px", "py")
    box = (
        targets.select(F.col("tx").alias("x"), F.col("ty").alias("y"))
        .unionByName(points.select(F.col("px").alias("x"), F.col("py").alias("y")))
        .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        .first()
    )
    x0, y0 = box["x0"] or 0.0, box["y0"] or 0.0
    extent = max((box["x1"] or 0.0) - x0, (box["y1"] or 0.0) - y0)
    # One cell at level 0 holds everything; those of the last level are a metre wide.
    depth = max(1, math.ceil(math.log(extent + 2, 4)))
    cell = ["level", "utm_zone", "cx", "cy"]
    size = F.pow(F.lit(4.0), F.lit(depth) - F.col("level"))

    def on_all_levels(df: DataFrame, x: str, y: str) -> DataFrame:
        rows = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
        return rows.withColumns({"cx": F.floor((F.col(x) - x0) / size), "cy": F.floor((F.col(y) - y0) / size)})

    held = on_all_levels(targets, "tx", "ty")
    pyramid = held.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("tx", "ty")).alias("one"))
    pyramid = stage(pyramid, "pyramid")

    own = on_all_levels(wanted, "px", "py")
    coarse = F.col("level") <= _COARSE_LEVELS
    known = pyramid.select(*cell, "one")
    to_one = F.hypot(F.col("px") - F.col("one.tx"), F.col("py") - F.col("one.ty"))
    bounds = own.where(coarse).join(F.broadcast(known.where(coarse)), cell).unionByName(own.where(~coarse).join(known.where(~coarse).hint("merge"), cell))
    bounds = bounds.groupBy(point_id, "utm_zone", "px", "py").agg(F.min(to_one).alias("bound"))
    # The 3 x 3 cells around a point, each as wide as the bound at least, hold all that is within it.
    level = F.greatest(F.lit(0), F.lit(depth) - F.ceil(F.log2(F.greatest("bound", F.lit(1.0))) / 2).cast("int"))
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    near = bounds.withColumns({"level": level, "o": F.explode(around)}).withColumns(
        {"cx": F.floor((F.col("px") - x0) / size) + F.col("o.dx"), "cy": F.floor((F.col("py") - y0) / size) + F.col("o.dy")}
    )

    def gap(position: str, origin: float, index: str) -> F.Column:
        """How far a coordinate lies outside the cell."""
        low = F.col(index) * size + origin
        return F.greatest(low - F.col(position), F.col(position) - low - size, F.lit(0.0))

    # Rounding must not part a target from its cell.
    reached = F.hypot(gap("px", x0, "cx"), gap("py", y0, "cy")) <= F.col("bound") * (1 + 1e-9) + 1e-6

    def within(df: DataFrame) -> DataFrame:
        """Cells that may hold a point's nearest target, by the tightest bound any of its cells gives."""
        return df.withColumn("bound", F.min("bound").over(Window.partitionBy(point_id))).where(reached)

    columns = [point_id, "px", "py", F.least("bound", to_one).alias("bound"), *cell, "n"]
    crowded = (F.col("n") > _LEAF_TARGETS) & (F.col("level") < depth)
    cells, n_crowded = stage_counting(within(near.where(reached).join(pyramid.hint("merge"), cell).select(*columns)), crowded, "near")
    searched = cells.where(~crowded)
    while n_crowded:
        whole = cells.where(crowded).select(
            point_id, "px", "py", "bound", "utm_zone", (F.col("level") + 1).alias("level"), F.col("cx").alias("wx"), F.col("cy").alias("wy")
        )
        parts = pyramid.withColumns({"wx": F.floor(F.col("cx") / 4), "wy": F.floor(F.col("cy") / 4)})
        opened = whole.join(parts.hint("merge"), ["level", "utm_zone", "wx", "wy"]).select(*columns)
        cells, n_crowded = stage_counting(within(opened), crowded, "near")
        searched = searched.unionByName(cells.where(~crowded))

    return within(searched), held, cell


def line_segments(lines: DataFrame, line_id: str, vertices: str = "vertices") -> DataFrame:
    """One row per straight piece of each line: ``(line_id, utm_zone, x1, y1, x2, y2)``.

    A line of a single vertex gives one zero-length piece, so it still
    counts as a point.
    """
    v = F.col(vertices)
    pairs = F.when(F.size(v) == 1, F.array(F.struct(F.get(v, 0).alias("a"), F.get(v, 0).alias("b")))).otherwise(
        F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v)).alias("b"))
    )
    return lines.where(v.isNotNull() & (F.size(v) > 0)).select(line_id, "utm_zone", F.explode(pairs).alias("e")).select(
        line_id,
        "utm_zone",
        F.col("e.a.x").alias("x1"),
        F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"),
        F.col("e.b.y").alias("y2"),
    ).where(F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull())


def point_segment_distance(px, py, x1, y1, x2, y2) -> F.Column:
    """Planar distance from a point to the closest point of a segment."""
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - x1) * dx + (py - y1) * dy) / len2))).otherwise(
        F.lit(0.0)
    )
    return F.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def signed_area(ring: F.Column) -> F.Column:
    """Area of a closed ring, positive if it runs anticlockwise."""
    x0, y0 = F.get(ring, 0)["x"], F.get(ring, 0)["y"]
    sides = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring)).alias("b"))

    def twice(total, e):
        a, b = e["a"], e["b"]
        return total + (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)

    return F.aggregate(sides, F.lit(0.0), twice) / 2


# A piece this close to an edge (m) runs along it.
ALONG_EDGE_M = 1e-6


def length_in_polygons(pieces: DataFrame, polygons: DataFrame, polygon_id: str, band: float = 1000.0) -> DataFrame:
    """``polygon_id, length_m``: length of the straight ``pieces`` inside each polygon they reach.

    ``pieces`` has ``utm_zone, x1, y1, x2, y2``; a polygon's ``boundary`` has its
    outer ring first, then holes. What runs along an edge, a hole's too, is inside.

    With every ring turned so that the polygon lies to its left, a point is
    inside if more edges to its right run up than down. So the length inside
    is a plain sum over pairs of piece and edge, of the part of the piece that
    has the edge to its right. Nothing is cut or gathered per piece, and sums
    are partial before the shuffle. Pairs meet by horizontal bands as in
    ``point_in_polygon_join``.
    """
    turned = F.transform("boundary", lambda r, i: F.when((signed_area(r) < 0) != (i > 0), F.reverse(r)).otherwise(r))
    edges = polygon_edges(polygons.withColumn("boundary", turned), polygon_id).toDF(polygon_id, "utm_zone", "ex1", "ey1", "ex2", "ey2")

    def banded(df: DataFrame, a: str, b: str) -> DataFrame:
        first, last = F.floor(F.least(a, b) / band).cast("long"), F.floor(F.greatest(a, b) / band).cast("long")
        return df.withColumn("_band", F.explode(F.sequence(first, last)))

    x1, y1, x2, y2, ex1, ey1, ex2, ey2 = [F.col(c) for c in ("x1", "y1", "x2", "y2", "ex1", "ey1", "ex2", "ey2")]
    pairs = banded(pieces, "y1", "y2").join(bounded_broadcast(banded(edges, "ey1", "ey2"), 2_000_000), ["utm_zone", "_band"])
    pairs = pairs.where(F.greatest(ex1, ex2) >= F.least(x1, x2) - 1)

    # The stretch of the piece that is level with the edge, within the band.
    level = y1 == y2
    low = F.greatest(F.least(y1, y2), F.least(ey1, ey2), F.col("_band") * band)
    high = F.least(F.greatest(y1, y2), F.greatest(ey1, ey2), (F.col("_band") + 1) * band)
    straddled = (ey1 > y1) != (ey2 > y1)
    share = F.when(level, straddled.cast("double")).otherwise(F.greatest(high - low, F.lit(0.0)) / F.abs(y2 - y1))

    # How far its two ends lie to the left of the edge.
    up = F.when(ey2 > ey1, 1.0).otherwise(-1.0)

    def left_by(x, y):
        return up * ((ex2 - ex1) * (y - ey1) - (ey2 - ey1) * (x - ex1)) / F.hypot(ex2 - ex1, ey2 - ey1)

    def at(y):
        return x1 + (y - y1) * (x2 - x1) / (y2 - y1)

    a = F.when(level, left_by(x1, y1)).otherwise(left_by(at(low), low))
    b = F.when(level, left_by(x2, y2)).otherwise(left_by(at(high), high))
    left = (
        F.when(F.greatest(F.abs(a), F.abs(b)) <= ALONG_EDGE_M, F.when(up > 0, 1.0).otherwise(0.0))
        .when(F.least(a, b) >= 0, 1.0)
        .when(F.greatest(a, b) <= 0, 0.0)
        .otherwise(F.greatest(a, b) / (F.abs(a) + F.abs(b)))
    )
    # A level piece counts as just above its line: along a top edge that is outside.
    on_top = level & (ey1 == y1) & (ey2 == y1) & (ex2 < ex1)
    overlap = F.greatest(F.least(F.greatest(x1, x2), ex1) - F.greatest(F.least(x1, x2), ex2), F.lit(0.0))
    inside = F.when(on_top, overlap).when((ey1 != ey2) & (share > 0), up * F.hypot(x2 - x1, y2 - y1) * share * left)
    return pairs.groupBy(polygon_id).agg(F.coalesce(F.sum(inside), F.lit(0.0)).alias("length_m"))


def lines_near_points(
    points: DataFrame,
    lines: DataFrame,
    point_id: str,
    line_id: str,
    cutoff: float,
    k: int | None = None,
    cell: float | None = None,
) -> DataFrame:
    """Lines passing strictly closer than ``cutoff`` to each point, nearest first.

    ``points`` has ``(point_id, utm_zone, px, py)`` and ``lines`` has
    ``(line_id, utm_zone, vertices)`` with vertices an array of ``{x, y}``.
    Returns ``(point_id, line_id, distance_m, line_rank)``, one row per pair
    within the cutoff in the same zone; with ``k`` only the ``k`` nearest
    lines of each point (ties to the smaller line id).

    Line pieces are cut to at most one grid cell (``cell``, default four
    cutoffs) and listed under every cell their box, widened by the cutoff,
    touches: at most 3 x 3 cells per piece. A point meets only the pieces
    listed under its own cell, an equi-join; the exact distance is then
    taken to those few. The ``k`` limit is a ``row_number`` filter, which
    Spark applies as a per-partition group limit before the shuffle.
    """
    cell = float(cell or 4.0 * cutoff)
    seg = line_segments(lines, line_id)
    n_pieces = F.greatest(F.ceil(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) / cell), F.lit(1)).cast("int")
    seg = seg.withColumn("_n", n_pieces).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    t0, t1 = F.col("_i") / F.col("_n"), (F.col("_i") + 1) / F.col("_n")
    pieces = seg.select(
        line_id,
        "utm_zone",
        (F.col("x1") + t0 * (F.col("x2") - F.col("x1"))).alias("x1"),
        (F.col("y1") + t0 * (F.col("y2") - F.col("y1"))).alias("y1"),
        (F.col("x1") + t1 * (F.col("x2") - F.col("x1"))).alias("x2"),
        (F.col("y1") + t1 * (F.col("y2") - F.col("y1"))).alias("y2"),
    )

    def cells(lo, hi):
        return F.sequence(F.floor((lo - cutoff) / cell).cast("long"), F.floor((hi + cutoff) / cell).cast("long"))

    keyed = pieces.withColumn("cx", F.explode(cells(F.least("x1", "x2"), F.greatest("x1", "x2")))).withColumn(
        "cy", F.explode(cells(F.least("y1", "y2"), F.greatest("y1", "y2")))
    )
    pts = points.where(F.col("px").isNotNull() & F.col("py").isNotNull() & F.col("utm_zone").isNotNull()).select(
        point_id,
        "utm_zone",
        "px",
        "py",
        F.floor(F.col("px") / cell).cast("long").alias("cx"),
        F.floor(F.col("py") / cell).cast("long").alias("cy"),
    )
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    near = (
        pts.join(keyed, ["utm_zone", "cx", "cy"])
        .select(point_id, line_id, d.alias("d"))
        .where(F.col("d") < F.lit(cutoff))
        .groupBy(point_id, line_id)
        .agg(F.min("d").alias("distance_m"))
    )
    ranked = near.withColumn(
        "line_rank", F.row_number().over(Window.partitionBy(point_id).orderBy("distance_m", line_id))
    )
    if k is not None:
        ranked = ranked.where(F.col("line_rank") <= k)
    return ranked


# Cells of the curve that keeps neighbours together: 65,536 each way.
CURVE_CELL_M = 256.0


def _spread_bits(v: F.Column) -> F.Column:
    """The 16 low bits of ``v``, each followed by a zero bit."""
    v = v.bitwiseAND(F.lit(0xFFFF))
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def by_place(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows with a zone and an extent (``x0, y0, x1, y1``) in ranges of nearby places.

    Ordered by zone and along a Z-order curve of the extent's centre, ready to
    be written by ``_part``.
    """
    x, y = [F.floor((F.col(a) + F.col(b)) / 2 / CURVE_CELL_M).cast("long") for a, b in (("x0", "x1"), ("y0", "y1"))]
    curve = _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1))
    return ordered_rows(df.withColumn("_curve", curve), ["utm_zone", "_curve"], partitions).drop("_curve", "_row")


def range_extents(placed: DataFrame) -> DataFrame:
    """``_part, utm_zone, x0, y0, x1, y1``: what each range of ``by_place`` covers in each zone."""
    return placed.groupBy("_part", "utm_zone").agg(F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1"))


def in_box(placed: DataFrame, extents: DataFrame, zone: int, box: tuple[float, float, float, float]) -> DataFrame:
    """Stored rows whose extent meets ``box`` (x0, y0, x1, y1, edges included).

    Only ranges that reach into the box are opened, and within them the row
    groups that do.
    """
    x0, y0, x1, y1 = box
    meets = (F.col("utm_zone") == zone) & (F.col("x0") <= x1) & (F.col("x1") >= x0) & (F.col("y0") <= y1) & (F.col("y1") >= y0)
    parts = [r[0] for r in extents.where(meets).select("_part").collect()]
    return placed.where(F.col("_part").isin(parts) & meets)


def piece_meets_box(box: tuple[float, float, float, float]) -> F.Column:
    """Whether the straight piece ``x1, y1, x2, y2`` has a point in ``box``, edges included."""
    bx0, by0, bx1, by1 = box
    x1, y1, x2, y2 = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    near = (F.least(x1, x2) <= bx1) & (F.greatest(x1, x2) >= bx0) & (F.least(y1, y2) <= by1) & (F.greatest(y1, y2) >= by0)
    # The line parts the corners unless all lie strictly on one side of it.
    sides = [(x2 - x1) * (cy - y1) - (y2 - y1) * (cx - x1) for cx in (bx0, bx1) for cy in (by0, by1)]
    return near & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)
