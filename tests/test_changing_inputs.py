"""Jobs over hand-written rows: inputs that change between runs, and odd identities."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from troutline.functions.text import capitalise_words
from troutline.operators.network import path_to_outlet
from troutline.plans.crossings import activity_counts_with_totals, crossing_keys
from troutline.plans.fish import species_by_site
from troutline.plans.network import accessible_segments
from troutline.plans.photos import photo_completeness
from troutline.plans.spatial import road_tenure_nearby, sites_in_watersheds
from troutline.sources.tables import SCHEMAS
from troutline.streaming.ingest import assessment_current_state, flow_ingest

DAY = dt.datetime(2022, 6, 1, 12)


def put(spark, folder: str, name: str, *rows: dict) -> None:
    """Write a table whose unnamed columns are null."""
    full = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows]
    pq.write_table(spark.createDataFrame(full, SCHEMAS[name]).toArrow(), f"{folder}/{name}.parquet")


def test_form_id_replaces_backfilled_id(spark, scratch):
    put(spark, scratch, "crossing_ids", {"external_crossing_reference": 1805555, "stream_crossing_id": 500})
    form = {"assessment_id": 1, "my_crossing_reference": 1805555, "source": "pscis_phase1.xlsm"}
    put(spark, scratch, "crossing_assessments", form)
    first = crossing_keys(spark, scratch, f"{scratch}/keys").first()
    assert (first.official_id, first.backfilled) == (500, True)
    put(spark, scratch, "crossing_assessments", form | {"pscis_crossing_id": 777})
    second = crossing_keys(spark, scratch, f"{scratch}/keys").first()
    assert (second.official_id, second.site_id, second.backfilled) == (777, 777, False)


def test_current_state_follows_an_issued_id(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    (tmp_path / "tables").mkdir()
    form = {"my_crossing_reference": 1805555, "source": "pscis_phase1.xlsm"}
    put(spark, tables, "crossing_ids", {"external_crossing_reference": 9, "stream_crossing_id": 10})
    put(spark, tables, "crossing_assessments", form | {"assessment_id": 1, "date_time_start": DAY})
    run = lambda: assessment_current_state(spark, tables, out).collect()
    assert [(r.site_id, r.n_assessments) for r in run()] == [(1805555, 1)]
    put(spark, tables, "crossing_ids", {"external_crossing_reference": 1805555, "stream_crossing_id": 500})
    assert [(r.site_id, r.assessment_id, r.n_assessments) for r in run()] == [(500, 1, 1)]


def test_numeric_station_stays_text(spark, scratch):
    put(spark, scratch, "daily_flows", {"station": "0812", "flow_date": dt.date(2020, 1, 1), "value": 1.5})
    rows = flow_ingest(spark, scratch, f"{scratch}/out").collect()
    assert [r.station for r in rows] == ["0812"]


def test_cards_that_differ_in_a_missing_replicate(spark, scratch):
    corner = [{"x": x, "y": y} for x, y in ((0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (0.0, 0.0))]
    put(spark, scratch, "watershed_areas", {"watershed_group_code": "AAAA", "utm_zone": 9, "boundary": [corner]})
    card = {"local_name": "1_us", "date_time_start": DAY, "utm_zone": 9, "utm_easting": 4.0, "utm_northing": 5.0}
    put(spark, scratch, "habitat_sites", card | {"channel_width_m_2": 3.0}, card | {"channel_width_m_3": 3.0})
    assert sites_in_watersheds(spark, scratch).count() == 2


def test_every_road_within_reach_is_listed(spark, scratch):
    roads = [
        {
            "road_id": i, "client_name": " Holder Ltd ", "map_label": f"R{i}", "life_cycle_status_code": "ACTIVE", "utm_zone": 9,
            "line": [{"x": -100.0, "y": float(i)}, {"x": 100.0, "y": float(i)}],
        }
        for i in range(1, 13)
    ]
    put(spark, scratch, "road_lines", *roads)
    put(spark, scratch, "crossing_assessments", {"assessment_id": 1, "utm_zone": 9, "easting": 0.0, "northing": 0.0})
    names = spark.createDataFrame([("HOLDER LTD", "Holder")], "client_name string, short_name string")
    rows = road_tenure_nearby(spark, scratch, names).orderBy("road_rank").collect()
    assert [(r.road_rank, r.road_tenure) for r in rows] == [(i, f"Holder R{i}") for i in range(1, 13)]


def test_pointer_loop_is_an_error(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1)], "segment_id long, parent long")
    with pytest.raises(ValueError, match="loop"):
        path_to_outlet(nodes, {}, {})


def test_first_letter_after_a_bracket(spark):
    df = spark.createDataFrame([("sculpin (general)",), ("élan",), ("3 spine",), (None,)], "s string")
    assert [r.s for r in df.select(capitalise_words("s").alias("s")).collect()] == ["Sculpin (General)", "Élan", "3 Spine", None]


@pytest.mark.parametrize("job", [activity_counts_with_totals, photo_completeness])
def test_keyed_joins_read_few_columns(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "assessment_comment" not in plan and "crew_members" not in plan


def test_species_lists_do_not_shuffle_fish_by_id(spark):
    plan = species_by_site(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(fish_id" not in plan


def test_any_number_of_species(spark, scratch):
    put(spark, scratch, "stream_segments", {"segment_id": 1, "edge_type": "stream", "length_m": 200.0, "gradient": 0.5})
    limits = [{"model_run_id": 7, "species_code": f"S{i}", "access_gradient_max": i / 1000} for i in range(1001)]
    put(spark, scratch, "species_thresholds", *limits)
    rows = accessible_segments(spark, scratch).collect()
    assert len(rows) == 1001 and sum(r.accessible for r in rows) == 501
