"""Crossing jobs against their reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.plans import crossings as C
from troutline.plans import crossings_sql as Q

CASES = {
    "barrier_scoring": (C.barrier_scoring, Q.BARRIER_SCORING_SQL),
    "structure_sizing": (C.structure_sizing, Q.STRUCTURE_SIZING_SQL),
    "road_class_surface": (C.road_class_surface, Q.ROAD_CLASS_SURFACE_SQL),
    "replacement_cost_estimate": (C.replacement_cost_estimate, Q.REPLACEMENT_COST_ESTIMATE_SQL),
    "cost_benefit_phase1": (C.cost_benefit_phase1, Q.COST_BENEFIT_PHASE1_SQL),
    "climate_risk_scores": (C.climate_risk_scores, Q.CLIMATE_RISK_SCORES_SQL),
    "crossing_priority": (C.crossing_priority, Q.CROSSING_PRIORITY_SQL),
    "fix_options": (C.fix_options, Q.FIX_OPTIONS_SQL),
    "activity_counts_with_totals": (C.activity_counts_with_totals, Q.ACTIVITY_COUNTS_WITH_TOTALS_SQL),
    "latest_model_run": (C.latest_model_run, Q.LATEST_MODEL_RUN_SQL),
    "missing_from_model": (C.missing_from_model, Q.MISSING_FROM_MODEL_SQL),
    "reconcile_crosswalk": (C.reconcile_crosswalk, Q.RECONCILE_CROSSWALK_SQL),
    "site_tracking": (C.site_tracking, Q.SITE_TRACKING_SQL),
    "assessment_submission": (C.assessment_submission, Q.ASSESSMENT_SUBMISSION_SQL),
    "assessment_ingest": (C.assessment_ingest, Q.ASSESSMENT_INGEST_SQL),
    "crossing_keys": (C.crossing_keys, Q.CROSSING_KEYS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, want, name)
