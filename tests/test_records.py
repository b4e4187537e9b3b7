"""Corrections, run changes, history, pages, flow series, regions and the equal-area grid."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from tests.test_changing_inputs import DAY, put
from troutline.functions.geo import albers_to_lonlat, lonlat_to_albers, utm_to_lonlat
from troutline.operators.changes import apply_corrections, changed_rows
from troutline.operators.spatial import piece_meets_box
from troutline.plans import hydrology, records, spatial
from troutline.plans import records_sql as Q

CASES = {
    "model_run_changes": (records.model_run_changes, Q.MODEL_RUN_CHANGES_SQL),
    "assessment_corrections": (records.assessment_corrections, Q.ASSESSMENT_CORRECTIONS_SQL),
    "crossing_history": (records.crossing_history, Q.CROSSING_HISTORY_SQL),
    "assessment_page": (records.assessment_page, Q.ASSESSMENT_PAGE_SQL),
    "daily_flow_series": (hydrology.daily_flow_series, Q.DAILY_FLOW_SERIES_SQL),
    "region_features": (spatial.region_features, Q.REGION_FEATURES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    got = rows_of_spark(job(spark, tables))
    assert got
    assert_same_rows(got, rows_of_duck(duck(tables), sql), name)


def test_crossings_by_period_from_stored_summaries(spark):
    tables = data_dir("sf0.01")
    exact = dict(duck(tables).execute(Q.CROSSINGS_BY_PERIOD_SQL).fetchall())
    got = {r.source: r.n_crossings for r in records.crossings_by_period(spark, tables).collect()}
    assert got.keys() == exact.keys() and all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())
    some = records.crossings_by_period(spark, tables, [2021, 2019])
    assert 0 < some.where("source = 'Total'").first().n_crossings < got["Total"]
    assert not any("crossing_assessments" in f for f in some.inputFiles())
    assert [tuple(r) for r in records.crossings_by_period(spark, tables, [1900]).collect()] == [("Total", 0.0)]


def test_changed_rows_and_their_mirror_image(spark):
    schema = "id long, a string, b double, c array<string>"
    old = spark.createDataFrame([(1, "x", 1.0, None), (2, "x", None, ["p"]), (3, None, 0.0, None), (4, "gone", 1.0, None)], schema)
    new = spark.createDataFrame([(1, "x", 1.0, None), (2, "X", 2.0, ["p"]), (3, None, 0.0, []), (5, None, None, None)], schema)
    want = {(2, "changed", ("a", "b")), (3, "changed", ("c",)), (4, "removed", None), (5, "added", None)}

    def found(a, b, buckets):
        return {(r.id, r.change, r.changed_columns and tuple(r.changed_columns)) for r in changed_rows(a, b, "id", buckets).collect()}

    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    for buckets in (1, 4096):
        assert found(old, new, buckets) == want
        assert found(new, old, buckets) == {(i, swap[change], columns) for i, change, columns in want}
    assert found(old, old, 16) == set()
    assert {r[1] for r in found(old.limit(0), new, 16)} == {"added"}


def test_the_last_correction_of_a_field_counts(spark):
    rows = [(1, "a", 1.5, dt.datetime(2022, 5, 1)), (2, "b", 2.5, None), (3, None, None, None)]
    df = spark.createDataFrame(rows, "id long, name string, size double, at timestamp_ntz")
    log = [
        (9, 1, "name", "last"), (3, 1, "name", "first"), (4, 1, "size", None), (5, 1, "size", "7"), (6, 2, "size", "8"), (7, 2, "size", None),
        (1, 2, "at", "2023-01-02 03:04:05"), (1, 99, "name", "nobody"), (1, 3, "colour", "red"), (1, 3, "id", "8"),
    ]
    log = spark.createDataFrame(log, "number int, id long, column string, value string").repartition(5)
    once = apply_corrections(df, log, "id")
    want = [(1, "last", 7.0, dt.datetime(2022, 5, 1)), (2, "b", None, dt.datetime(2023, 1, 2, 3, 4, 5)), (3, None, None, None)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, apply_corrections(once, log, "id").collect())) == want


def test_pages_join_to_the_whole_sheet(spark):
    tables = data_dir("sf0.01")
    whole = {r.position: r.assessment_id for r in records.assessment_page(spark, tables).collect()}
    pages = [records.assessment_page(spark, tables, a, a + 999).collect() for a in range(1, len(whole) + 1, 1000)]
    assert {r.position: r.assessment_id for page in pages for r in page} == whole
    assert [len(p) for p in pages[:-1]] == [1000] * (len(pages) - 1)


def test_flow_gaps_take_the_next_value(spark, scratch):
    day = DAY.date()
    values = {0: None, 1: 2.0, 5: None, 6: 3.0, 8: None}
    put(spark, scratch, "daily_flows", *[{"station": "s", "flow_date": day + dt.timedelta(days=i), "value": v} for i, v in values.items()] * 2)
    got = sorted((r.flow_date - day).days for r in hydrology.daily_flow_series(spark, scratch).collect())
    assert got == list(range(9))
    filled = {(r.flow_date - day).days: (r.value, r.value_date and (r.value_date - day).days) for r in hydrology.daily_flow_series(spark, scratch).collect()}
    assert filled == {0: (2.0, 1), 1: (2.0, 1)} | {i: (3.0, 6) for i in range(2, 7)} | {7: (None, None), 8: (None, None)}


def test_albers_examples_and_round_trip(spark):
    rows = [(9, 582719.0, 6073883.0), (10, 582719.0, 6073883.0), (None, 1.0, 1.0), (9, None, 1.0)]
    df = spark.createDataFrame(rows, "z int, e double, n double").select(utm_to_lonlat("z", "e", "n").alias("ll"))
    got = [r.at and (round(r.at.x, 2), round(r.at.y, 2)) for r in df.select(lonlat_to_albers("ll.lon", "ll.lat").alias("at")).collect()]
    assert got == [(890154.49, 1090823.51), (1274745.86, 1097815.81), None, None]
    places = spark.createDataFrame([(-126.0, 45.0), (-139.0, 60.0), (-114.1, 48.3), (-123.4, 54.0)], "lon double, lat double")
    back = places.withColumn("at", lonlat_to_albers("lon", "lat")).withColumn("back", albers_to_lonlat("at.x", "at.y")).collect()
    assert abs(back[0]["at"].x - 1e6) < 1e-6 and abs(back[0]["at"].y) < 1e-6
    assert all(abs(r.lon - r.back.lon) < 1e-8 and abs(r.lat - r.back.lat) < 1e-8 for r in back)


def test_positions_of_every_crossing(spark):
    tables = data_dir("sf0.01")
    kinds = {r.kind: r["count"] for r in spatial.albers_positions(spark, tables).groupBy("kind").count().collect()}
    con = duck(tables)
    latest = "SELECT count(*) FROM modelled_crossings WHERE model_run_id = (SELECT max(model_run_id) FROM modelled_crossings)"
    assert kinds["assessment"] == con.execute("SELECT count(DISTINCT assessment_id) FROM crossing_assessments").fetchone()[0]
    assert kinds["crossing"] == con.execute(latest).fetchone()[0]


def test_pieces_that_touch_or_pass_a_box(spark):
    pieces = {
        "through": (-5, 5, 15, 6), "corner": (-1, 1, 1, -1), "misses corner": (-2, 1, 1, -2), "inside": (4, 4, 5, 5),
        "along edge": (0, -5, 0, 15), "beside": (10.5, -5, 10.5, 15), "point on edge": (10, 3, 10, 3), "point off": (11, 3, 11, 3),
    }
    df = spark.createDataFrame([(k, *map(float, v)) for k, v in pieces.items()], "k string, x1 double, y1 double, x2 double, y2 double")
    assert {r.k for r in df.where(piece_meets_box((0.0, 0.0, 10.0, 10.0))).collect()} == pieces.keys() - {"misses corner", "beside", "point off"}


def test_a_region_opens_few_ranges(spark):
    from troutline.operators.spatial import by_place, in_box, range_extents
    from troutline.operators.stage import stage

    side = F.col("id") % 100 * 1000.0
    up = F.floor(F.col("id") / 100) * 1000.0
    grid = spark.range(10_000).select("id", F.lit(9).alias("utm_zone"), side.alias("x0"), up.alias("y0"), (side + 99).alias("x1"), (up + 99).alias("y1"))
    placed = stage(by_place(grid, 64))
    found = in_box(placed, range_extents(placed), 9, (20_000.0, 30_000.0, 29_000.0, 39_000.0))
    assert found.count() == 100
    assert found.select("_part").distinct().count() <= 8 < placed.select("_part").distinct().count()
