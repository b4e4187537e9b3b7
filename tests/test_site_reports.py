"""Catchments, reconnection, effort, recaptures and site reports against brute-force SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from tests.test_changing_inputs import DAY, put
from troutline.operators.ordered import with_previous
from troutline.plans import catchment, fish, network, network_sql, reports, reports_sql, survey_sql

CASES = {
    "catchment_stats": (catchment.catchment_stats, network_sql.CATCHMENT_STATS_SQL),
    "fish_above_below": (fish.fish_above_below, survey_sql.FISH_ABOVE_BELOW_SQL),
    "complete_effort": (fish.complete_effort, survey_sql.COMPLETE_EFFORT_SQL),
    "habitat_overview": (reports.habitat_overview, reports_sql.HABITAT_OVERVIEW_SQL),
    "life_history_ranges": (fish.life_history_ranges, survey_sql.LIFE_HISTORY_RANGES_SQL),
    "reconnection_plan": (network.reconnection_plan, network_sql.RECONNECTION_PLAN_SQL),
    "site_summary": (reports.site_summary, reports_sql.SITE_SUMMARY_SQL),
    "tag_recaptures": (fish.tag_recaptures, survey_sql.TAG_RECAPTURES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confirmation_layer(spark, scratch, scale):
    tables = data_dir(scale)
    points = reports.confirmation_map_layer(spark, tables, scratch)
    assert_same_rows(rows_of_spark(points.drop("lon", "lat")), rows_of_duck(duck(tables), reports_sql.CONFIRMATION_MAP_LAYER_SQL))
    placed = points.where("lon is not null and lat is not null").count()
    assert spark.read.text(f"{scratch}/features").count() == placed > 0


def test_previous_row_of_a_key_spread_over_tasks(spark):
    rows = [("hot", i) for i in range(200)] + [("a", 1), ("z", 5), ("z", 7)]
    df = spark.createDataFrame(rows, "key string, at int").repartition(5)
    got = {(r.key, r.at): r.previous and r.previous.at for r in with_previous(df, "key", ["at"], ["at"], 16).collect()}
    assert got == {("hot", i): i - 1 if i else None for i in range(200)} | {("a", 1): None, ("z", 5): None, ("z", 7): 5}


def test_passes_without_fish_count_as_zero(spark, scratch):
    row = {"local_name": "1_us_ef1", "date_time_start": DAY, "sampling_method": "electrofishing", "method_number": 1}
    rows = [
        row | {"fish_id": 1, "pass_number": 1, "species": "Rainbow Trout"},
        row | {"fish_id": 1, "pass_number": 1, "species": "Rainbow Trout"},
        row | {"fish_id": 2, "pass_number": 2, "species": "No Fish Caught", "local_name": " 1_US-ef_1"},
        row | {"fish_id": 3, "pass_number": 1, "species": "No Fish Caught", "method_number": 2},
    ]
    put(spark, scratch, "fish_records", *rows)
    got = {(r.method_number, r.pass_number, r.species, r.catch) for r in fish.complete_effort(spark, scratch).collect()}
    assert got == {(1, 1, "rainbow trout", 1), (1, 2, "rainbow trout", 0), (2, 1, "no fish caught", 0)}


def test_recapture_of_a_tag_in_another_log(spark, scratch):
    put(
        spark, scratch, "tag_reads",
        {"log_name": "a", "line_no": 1, "line": "01/06/2022 12:00:00 TAG 900"},
        {"log_name": "b", "line_no": 4, "line": "11/06/2022 12:00:00 TAG  900"},
        {"log_name": "b", "line_no": 5, "line": "11/06/2022 12:00:00 TAG"},
    )
    put(
        spark, scratch, "fish_records",
        {"fish_id": 7, "local_name": "1_us", "date_time_start": DAY, "length": 90.0, "tag_log": "a", "row_id": 1},
        {"fish_id": 5, "local_name": "1_ds", "date_time_start": DAY + dt.timedelta(days=10), "length": 95.0, "tag_log": "b", "row_id": 4},
        {"fish_id": 6, "local_name": "1_ds", "date_time_start": DAY, "tag_log": "b", "row_id": 5},
    )
    assert [tuple(r) for r in fish.tag_recaptures(spark, scratch).collect()] == [("900", 5, 7, 10, 5.0, True)]
