"""Spatial jobs: brute-force SQL, projection examples and round trips."""

from __future__ import annotations

import math

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.functions.geo import lonlat_to_utm, utm_to_lonlat
from troutline.operators.spatial import cells_to_search, length_in_polygons, nearest_join, point_in_polygon_join
from troutline.plans import spatial as SP
from troutline.plans import spatial_sql as Q

CASES = {
    "sites_in_watersheds": (SP.sites_in_watersheds, Q.SITES_IN_WATERSHEDS_SQL),
    "species_presence_matrix": (SP.species_presence_matrix, Q.SPECIES_PRESENCE_MATRIX_SQL),
    "watershed_bbox_filter": (SP.watershed_bbox_filter, Q.WATERSHED_BBOX_FILTER_SQL),
    "road_density": (SP.road_density, Q.ROAD_DENSITY_SQL),
    "road_tenure_nearby": (SP.road_tenure_nearby, Q.ROAD_TENURE_NEARBY_SQL),
    "nearest_modelled_crossing": (SP.nearest_modelled_crossing, Q.NEAREST_MODELLED_CROSSING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


def test_projection_examples(spark):
    df = spark.createDataFrame([(9, 582719.0, 6073883.0), (9, 645437.0, 6035013.0), (None, 1.0, 2.0)], "z int, e double, n double")
    rows = df.select(utm_to_lonlat("z", "e", "n").alias("p")).collect()
    assert abs(rows[0].p.lon - -127.713068) < 1e-6 and abs(rows[0].p.lat - 54.805282) < 1e-6
    assert abs(rows[1].p.lon - -126.757260) < 1e-6 and abs(rows[1].p.lat - 54.441966) < 1e-6
    assert rows[2].p is None


def test_utm_round_trip(spark):
    pts = [(lon / 10.0, lat / 10.0) for lon in range(-1310, -1150, 7) for lat in range(490, 600, 9)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    u = df.select("lon", "lat", lonlat_to_utm("lon", "lat").alias("u")).select("lon", "lat", "u.*")
    back = u.select("*", utm_to_lonlat("utm_zone", "easting", "northing").alias("b"))
    again = back.select("easting", "northing", lonlat_to_utm("b.lon", "b.lat", F.col("utm_zone")).alias("u2"))
    for r in again.collect():
        assert abs(r.easting - r.u2.easting) < 0.01 and abs(r.northing - r.u2.northing) < 0.01


def test_point_in_polygon_edges_and_holes(spark):
    # A 10 x 10 square with a 2 x 2 hole; points inside, in the hole, on edges, outside.
    sq = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
          [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]
    polys = spark.createDataFrame(
        [("A", 9, [[{"x": x, "y": y} for x, y in ring] for ring in sq])],
        "watershed_group_code string, utm_zone int, boundary array<array<struct<x:double,y:double>>>",
    )
    pts = spark.createDataFrame(
        [(1, 9, 1.0, 1.0), (2, 9, 5.0, 5.0), (3, 9, 10.0, 5.0), (4, 9, 4.0, 5.0), (5, 9, 11.0, 5.0),
         (6, 10, 1.0, 1.0), (7, 9, 0.0, 0.0), (8, 9, 5.0, 10.0)],
        "pid int, utm_zone int, x double, y double",
    )
    got = {r.pid for r in point_in_polygon_join(pts, polys, "pid", "watershed_group_code", "x", "y", band=3.0).collect()}
    assert got == {1, 3, 4, 7, 8}


def test_nearest_join_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    targets = [(i, 9 if i % 5 else 10, rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for i in range(300)]
    targets += [(1000, 9, 10.0, 10.0), (999, 9, 10.0, 10.0)]  # made-up tie: same spot, two ids
    points = [(j, 9 if j % 3 else 10, rnd.uniform(-2000, 7000), rnd.uniform(-2000, 7000)) for j in range(200)]
    points += [(500, 9, 10.0, 10.0), (501, 11, 1.0, 1.0)]
    t = spark.createDataFrame(targets, "tid long, utm_zone int, tx double, ty double")
    p = spark.createDataFrame(points, "pid long, utm_zone int, px double, py double")
    got = {r.pid: (r.tid, r.distance_m) for r in nearest_join(p, t, "pid", "tid").collect()}
    for pid, zone, x, y in points:
        cands = [((x - tx) ** 2 + (y - ty) ** 2) ** 0.5 for _, z, tx, ty in targets if z == zone]
        if not cands:
            assert got[pid] == (None, None)
            continue
        best = min((((x - tx) ** 2 + (y - ty) ** 2) ** 0.5, tid) for tid, z, tx, ty in targets if z == zone)
        assert got[pid][0] == best[1] and abs(got[pid][1] - best[0]) < 1e-9
    assert got[500][0] == 999


def _brute_lines_near(points, lines, cutoff, k):
    def dist(px, py, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((px - a[0]) * dx + (py - a[1]) * dy) / l2))
        return math.hypot(px - (a[0] + t * dx), py - (a[1] + t * dy))

    out = []
    for pid, pz, px, py in points:
        if px is None or py is None or pz is None:
            continue
        near = []
        for lid, lz, verts in lines:
            if lz != pz:
                continue
            pairs = [(verts[0], verts[0])] if len(verts) == 1 else list(zip(verts[:-1], verts[1:]))
            d = min(dist(px, py, a, b) for a, b in pairs)
            if d < cutoff:
                near.append((d, lid))
        near.sort()
        out += [(pid, lid, d, i + 1) for i, (d, lid) in enumerate(near[:k])]
    return out


def test_lines_near_points_against_brute_force(spark):
    from troutline.operators.spatial import lines_near_points

    lines = [
        (1, 9, [(0.0, 0.0), (5000.0, 0.0)]),  # long line over many grid cells
        (2, 9, [(100.0, 100.0)]),  # a single vertex
        (3, 9, [(200.0, 10.0), (200.0, 10.0)]),  # zero-length piece
        (4, 10, [(0.0, 0.0), (10.0, 0.0)]),  # same place, other zone
        (5, 9, [(2500.0, -40.0), (2500.0, 40.0), (2600.0, 40.0)]),
        (6, 9, [(-10.0, 29.0), (10.0, 29.0)]),
        (7, 9, [(-10.0, -29.0), (10.0, -29.0)]),  # ties with line 6 at the origin
    ]
    points = [
        (10, 9, 0.0, 0.0),
        (11, 9, 2500.0, 30.0),  # exactly on the cutoff from line 1: excluded
        (12, 9, 2510.0, 20.0),
        (13, 9, 100.0, 129.999),
        (14, 9, 200.0, 40.0),
        (15, 9, None, 5.0),
        (16, None, 1.0, 1.0),
        (17, 10, 5.0, 3.0),
        (18, 9, 4999.0, -29.5),
    ]
    pdf = spark.createDataFrame(points, "pid long, utm_zone int, px double, py double")
    ldf = spark.createDataFrame(
        [(lid, z, [{"x": x, "y": y} for x, y in v]) for lid, z, v in lines],
        "lid long, utm_zone int, vertices array<struct<x:double,y:double>>",
    )
    for k in (None, 2):
        got = sorted(
            (r.pid, r.lid, r.distance_m, r.line_rank)
            for r in lines_near_points(pdf, ldf, "pid", "lid", 30.0, k).collect()
        )
        want = sorted(_brute_lines_near(points, lines, 30.0, k or 100))
        assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))



def test_projected_assessments_return_to_their_utm(spark):
    tables = data_dir("sf0.01")
    ll = SP.project_to_lonlat(spark, tables).where(F.col("kind") == "assessment")
    src = spark.read.parquet(f"{tables}/crossing_assessments.parquet").dropDuplicates(["assessment_id"])
    assert ll.count() == src.count()
    back = ll.where(F.col("lon").isNotNull()).join(
        src.select(F.col("assessment_id").alias("id"), "utm_zone", "easting", "northing"), "id"
    ).select("easting", "northing", lonlat_to_utm("lon", "lat", "utm_zone").alias("u"))
    worst = back.select(
        F.max(F.greatest(F.abs(F.col("u.easting") - F.col("easting")), F.abs(F.col("u.northing") - F.col("northing"))))
    ).first()[0]
    assert back.count() > 0 and worst < 1e-3


def test_photo_utm_returns_to_the_gps_position(spark):
    tables = data_dir("sf0.01")
    u = SP.photo_utm(spark, tables)
    gps = spark.read.parquet(f"{tables}/photo_files.parquet").select("path", "gps_longitude", "gps_latitude")
    back = u.join(gps, "path").select(
        "gps_longitude", "gps_latitude", utm_to_lonlat("utm_zone", "easting", "northing").alias("ll")
    )
    worst = back.select(
        F.max(F.greatest(F.abs(F.col("ll.lon") - F.col("gps_longitude")), F.abs(F.col("ll.lat") - F.col("gps_latitude"))))
    ).first()[0]
    assert back.count() > 0 and worst < 1e-8


def test_nearest_join_with_repeated_positions(spark):
    # Many points at one position, targets repeated at one position, and a point without a position.
    pts = [(i, 9, 100.0, 100.0) for i in range(200)] + [(500, 9, 5000.0, 5000.0), (501, 9, None, 1.0)]
    tgs = [(10, 9, 90.0, 100.0), (7, 9, 90.0, 100.0), (3, 9, 110.0, 100.0), (4, 9, 5003.0, 5004.0)]
    p = spark.createDataFrame(pts, "pid long, utm_zone int, px double, py double")
    t = spark.createDataFrame(tgs, "tid long, utm_zone int, tx double, ty double")
    got = {r.pid: (r.tid, r.distance_m) for r in nearest_join(p, t, "pid", "tid").collect()}
    assert len(got) == len(pts)
    assert all(got[i] == (3, 10.0) for i in range(200))
    assert got[500] == (4, 5.0) and got[501] == (None, None)


def test_nearest_join_reads_its_inputs_once(spark):
    nothing = [(7, None, 1.0, 1.0), (8, 9, None, 1.0), (9, 11, 5.0, 5.0)]  # no zone, no position, no target in the zone
    p = spark.createDataFrame([(1, 9, 0.0, 0.0), (1, 9, 0.0, 0.0), (2, 9, -0.0, 0.0), *nothing], "pid long, utm_zone int, px double, py double")
    t = spark.createDataFrame([(5, 9, 3.0, 4.0), (4, 9, -3.0, 4.0), (3, None, 0.0, 0.0)], "tid long, utm_zone int, tx double, ty double")
    found = nearest_join(p, t, "pid", "tid")
    want = [(1, 4, 5.0), (1, 4, 5.0), (2, 4, 5.0), (7, None, None), (8, None, None), (9, None, None)]
    assert sorted(map(tuple, found.collect())) == want
    # The search itself works on stored positions, so only the last join reads the points again.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_nearest_join_sends_no_growing_table_through_the_driver(spark, monkeypatch):
    from troutline.operators import spatial

    plans = []

    def seen(df, condition, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_counting(df, condition, label)

    stage_counting = spatial.stage_counting
    monkeypatch.setattr(spatial, "stage_counting", seen)
    p = spark.range(200).selectExpr("id AS pid", "9 AS utm_zone", "id * 10D AS px", "id * 7D AS py")
    t = spark.range(300).selectExpr("id AS tid", "9 AS utm_zone", "id * 6D + 1 AS tx", "id * 5D AS ty")
    found = nearest_join(p, t, "pid", "tid")
    assert found.where("tid IS NOT NULL").count() == 200
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    # Only the coarse cells, whose number is bounded, are sent to all tasks.
    assert plans[0].count("BroadcastHashJoin") == 1 and not any("BroadcastHashJoin" in plan for plan in plans[1:])


def test_far_points_and_dense_clusters_meet_few_targets(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    # A dense cluster, a thin spread, points inside, between and very far off.
    spots = np.concatenate([rng.uniform(0, 60, (3000, 2)), rng.uniform(-4e4, 4e4, (500, 2))]) + 5e5
    places = np.concatenate([rng.uniform(0, 60, (300, 2)), rng.uniform(-5e4, 5e4, (100, 2)), [[9e5, 9e5], [-4e5, 30.0]]]) + 5e5
    t = spark.createDataFrame([(i, 9, *map(float, p)) for i, p in enumerate(spots)], "tid long, utm_zone int, tx double, ty double")
    p = spark.createDataFrame([(i, 9, *map(float, p)) for i, p in enumerate(places)], "pid long, utm_zone int, px double, py double")
    found = nearest_join(p, t, "pid", "tid")
    gaps = np.hypot(*(places[:, None] - spots[None]).transpose(2, 0, 1))
    assert {r.pid: r.tid for r in found.collect()} == dict(enumerate(gaps.argmin(axis=1).tolist()))
    cells, _, _ = cells_to_search(p, t, "pid", "tid")
    met = {r.pid: r.n for r in cells.groupBy("pid").agg(F.sum("n").alias("n")).collect()}
    assert sum(met.values()) < 40 * len(places) and max(met.values()) < 200, (sum(met.values()) / len(places), max(met.values()))


def _road_tables(spark, folder, roads):
    """Two made-up areas with a slanting border and two holes that touch, and one area without extent."""
    ring = lambda *points: [{"x": float(x), "y": float(y)} for x, y in points]
    left = [ring((0, 0), (30, 0), (47, 90), (0, 90), (0, 0)), ring((10, 10), (20, 10), (20, 20), (10, 20), (10, 10)),
            ring((10, 20), (20, 20), (20, 30), (10, 30), (10, 20))]
    right = [ring((47, 90), (100, 90), (100, 0), (30, 0), (47, 90))]  # runs clockwise
    flat = [ring((0, 200), (10, 200), (0, 200))]
    shape = "array<struct<x:double,y:double>>"
    areas = spark.createDataFrame([("L", 9, left), ("R", 9, right), ("FLAT", 9, flat)], f"watershed_group_code string, utm_zone int, boundary array<{shape}>")
    lines = [(i, status, zone, [{"x": x, "y": y} for x, y in line]) for i, (status, zone, line) in enumerate(roads)]
    tables = {
        "watershed_areas": areas,
        "road_lines": spark.createDataFrame(lines, f"road_id long, life_cycle_status_code string, utm_zone int, line {shape}"),
        "modelled_crossings": spark.createDataFrame(
            [(1, 2, 9, 30.0, 0.0), (2, 2, 9, 15.0, 15.0), (3, 2, 10, 5.0, 5.0), (4, 1, 9, 5.0, 5.0)],
            "stream_crossing_id long, model_run_id int, utm_zone int, utm_easting double, utm_northing double",
        ),
    }
    os.makedirs(folder)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    return folder


def test_roads_are_cut_at_borders_and_holes(spark, scratch):
    border = [(30.0 + 17 * t, 90.0 * t) for t in (0.1, 0.37, 0.81)]
    roads = [
        ("ACTIVE", 9, [(-10.0, 25.0), (60.0, 25.0)]),  # through a hole and over the border
        ("ACTIVE", 9, border),  # along the slanting border: inside both
        ("ACTIVE", 9, [(5.0, 20.0), (25.0, 20.0)]),  # along the edge that two holes share
        ("ACTIVE", 9, [(20.0, 5.0), (20.0, 35.0)]),  # along the side of both holes
        ("ACTIVE", 9, [(-5.0, 90.0), (120.0, 90.0)]),  # along the top
        ("ACTIVE", 9, [(120.0, 0.0), (-5.0, 0.0)]),  # along the bottom
        ("ACTIVE", 9, [(12.0, 12.0), (18.0, 28.0)]),  # in the holes, over their common edge
        ("ACTIVE", 9, [(1.0, 1.0), (2.0, None), (3.0, 1.0), (4.0, 1.0)]),
        ("RETIRED", 9, [(1.0, 1.0), (2.0, 2.0)]),
        ("ACTIVE", 10, [(1.0, 1.0), (2.0, 2.0)]),
    ]
    tables = _road_tables(spark, f"{scratch}/whole", roads)
    got = {r[0]: r[1:] for r in rows_of_spark(SP.road_density(spark, tables))}
    assert_same_rows([(k, *v) for k, v in got.items()], rows_of_duck(duck(tables), Q.ROAD_DENSITY_SQL))
    slant = 0.71 * math.hypot(17, 90)
    at = 30 + 17 * 25 / 90
    assert math.isclose(got["L"][1] * 1000, (at - 10) + slant + 20 + 30 + 47 + 30 + 1, abs_tol=1e-5)
    assert math.isclose(got["R"][1] * 1000, (60 - at) + slant + 53 + 70, abs_tol=1e-5)
    assert [got[k][2] for k in ("L", "R", "FLAT")] == [1, 1, 0] and got["FLAT"] == (0.0, 0.0, 0, None)

    halves = []
    for status, zone, line in roads:
        (xa, ya), (xb, yb) = line[0], line[-1]
        whole = len(line) == 2
        middle = (xa + 0.3 * (xb - xa), ya + 0.3 * (yb - ya))
        halves += [(status, zone, [line[0], middle]), (status, zone, [middle, line[-1]])] if whole else [(status, zone, line)]
    again = SP.road_density(spark, _road_tables(spark, f"{scratch}/split", halves))
    assert_same_rows(rows_of_spark(again), [(k, *v) for k, v in got.items()])


def test_length_inside_equals_many_small_steps(spark):
    import random

    rnd = random.Random(3)
    corners = [(math.cos(a / 9 * 2 * math.pi) * r, math.sin(a / 9 * 2 * math.pi) * r) for a, r in ((i, rnd.uniform(500, 3000)) for i in range(9))]
    star = spark.createDataFrame(
        [("A", 9, [[{"x": x, "y": y} for x, y in corners + corners[:1]]])], "area string, utm_zone int, boundary array<array<struct<x:double,y:double>>>"
    )
    pieces = [(9, *(rnd.uniform(-3500, 3500) for _ in range(4))) for _ in range(40)]

    def inside(x, y):
        sides = zip(corners, corners[1:] + corners[:1])
        return sum((ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay) for (ax, ay), (bx, by) in sides) % 2

    steps = 4000
    want = sum(
        math.hypot(x2 - x1, y2 - y1) / steps * sum(inside(x1 + (i + 0.5) / steps * (x2 - x1), y1 + (i + 0.5) / steps * (y2 - y1)) for i in range(steps))
        for _, x1, y1, x2, y2 in pieces
    )
    got = length_in_polygons(spark.createDataFrame(pieces, "utm_zone int, x1 double, y1 double, x2 double, y2 double"), star, "area")
    assert abs(got.first().length_m - want) < 40 * 2
