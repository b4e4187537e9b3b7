"""Hand-written rows with the figures that the scoring, key and effort rules give."""

from __future__ import annotations

import pytest

from tests.test_changing_inputs import DAY, put
from troutline.plans import crossings, fish, reports
from troutline.sources.tables import MODELLED_CROSSINGS

CULVERT = {"assessment_id": 1, "source": "pscis_phase1.xlsm", "crossing_type": "Closed Bottom Structure", "date_time_start": DAY}
SCORED = CULVERT | {
    "length_or_width_meters": 25.0, "continuous_embeddedment_yes_no": "No", "outlet_drop_meters": 0.05,
    "culvert_slope_percent": 2.0, "downstream_channel_width_meters": 5.0, "diameter_or_span_meters": 3.0,
}


def test_barrier_score(spark, scratch):
    put(spark, scratch, "crossing_assessments", SCORED)
    row = crossings.barrier_scoring(spark, scratch).first()
    assert (row.final_score, row.barrier_result) == (24, "Barrier")


@pytest.mark.parametrize(
    "depth,diameter,score",
    [(None, None, 5), (0.3, None, 0), (0.2, None, None), (0.2, 0.0, None), (0.2, 1.0, 0), (0.1, 1.0, 5)],
)
def test_embedment_score(spark, scratch, depth, diameter, score):
    embedded = {"continuous_embeddedment_yes_no": " YES", "average_depth_embededdment_meters": depth, "diameter_or_span_meters": diameter}
    put(spark, scratch, "crossing_assessments", SCORED | embedded)
    assert crossings.barrier_scoring(spark, scratch).first().embed_score == score


def test_short_references_are_lifted(spark, scratch):
    put(spark, scratch, "crossing_assessments", CULVERT | {"my_crossing_reference": 1805555})
    put(spark, scratch, "crossing_ids")
    key = crossings.keyed_assessments(spark, scratch).first()
    assert (key.site_id, key.aggregated_crossings_id) == (1805555, 1001805555)


def test_model_tables_keep_all_columns(spark, scratch):
    rows = [{"stream_crossing_id": i, "model_run_id": run, "bt_rearing_km": 1.5} for i, run in ((1, 6), (1, 7), (2, 7))]
    put(spark, scratch, "modelled_crossings", *rows)
    latest, stored = crossings.latest_model_run(spark, scratch), reports.snapshot_refresh(spark, scratch, out_dir=f"{scratch}/kept")
    assert latest.columns == stored.columns == MODELLED_CROSSINGS.names
    assert (latest.count(), stored.count()) == (2, 3) and latest.first().bt_rearing_km == 1.5


def caught(unit, number, species, n, seconds, first):
    row = {"local_name": unit, "sampling_method": "electrofishing", "method_number": 1, "date_time_start": DAY}
    return [row | {"fish_id": first + i, "pass_number": number, "species": species, "ef_seconds": seconds} for i in range(n)]


def test_depletion_over_the_passes_that_were_fished(spark, scratch):
    # Passes 2 to 4 catch 8, 4 and 2: each takes half of what is left of 16.
    rows = [*caught("1_us_ef1", 2, "Coho Salmon", 8, 100, 0), *caught("1_us_ef1", 3, "coho salmon ", 4, 100, 20)]
    rows += [*caught("1_us_ef1", 4, "Coho Salmon", 2, 100, 40), *caught("1_us_ef1", None, "Coho Salmon", 3, 100, 50)]
    # The same with an empty fifth pass of unknown effort: no line at all.
    lost = [r | {"local_name": "2_us_ef1", "fish_id": r["fish_id"] + 100} for r in rows]
    lost += caught("2_us_ef1", 5, "No Fish Caught", 1, None, 300)
    put(spark, scratch, "fish_records", *rows, *lost)
    got = {r.local_name: r for r in fish.depletion_estimate(spark, scratch).collect()}
    known, unknown = got["1_us_ef1"], got["2_us_ef1"]
    assert known.passes == 3 and abs(known.n_hat - 16) < 1e-9 and abs(known.slope + 0.005) < 1e-12
    assert (unknown.passes, unknown.slope, unknown.intercept, unknown.n_hat) == (4, None, None, None)


def test_density_and_fish_held_back(spark, scratch):
    rows = [*caught("7_ds_ef1", 1, "Coho Salmon", 5, 60, 0), *caught("7_us_ef1", 1, "No Fish Caught", 1, 60, 10)]
    put(spark, scratch, "fish_records", *rows, *caught("7_DS_ef1", 1, "Coho Salmon", 5, 60, 0))
    card = {"date_time_start": DAY, "site_length": 5.0, "channel_width_m": 2.0}
    put(spark, scratch, "habitat_sites", card | {"local_name": "7_ds_ef1"}, card | {"local_name": "7_us_ef1"})
    density = {r.species: r.density_100m2 for r in fish.fish_density(spark, scratch).collect()}
    assert density["Coho Salmon"] == 50.0
    assert [tuple(r) for r in fish.fish_above_below(spark, scratch).collect()] == [(7, "coho salmon", 0, 5, 0.0, 50.0, True)]


def test_habitat_per_cost_of_another_species(spark, scratch):
    put(spark, scratch, "crossing_assessments", SCORED | {"pscis_crossing_id": 9, "fill_depth_meters": 1.0})
    put(spark, scratch, "crossing_ids")
    model = {"stream_crossing_id": 9, "model_run_id": 7, "st_network_km": 1.0, "bt_network_km": 3.0, "ften_file_type_description": "Forest Service Road"}
    put(spark, scratch, "modelled_crossings", model | {"transport_line_surface_description": "loose"})
    gains = [crossings.cost_benefit_phase1(spark, scratch, s).first() for s in ("ST", "BT")]
    assert [gains[0].st_network_km, gains[1].bt_network_km] == [1.0, 3.0]
    assert gains[0].cost_est_1000s and gains[1].gross_linear_m_per_1000 > 2.9 * gains[0].gross_linear_m_per_1000
