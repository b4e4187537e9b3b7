"""Plan shape of every job: no Cartesian products, no nested-loop joins and no
Python evaluation in the physical plan; jobs that need a few columns of a
wide table read only those, and filters reach the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.conftest import data_dir
from troutline.plans import crossings, fish, habitat, hydrology, network, photos, records, reports, spatial
from troutline.streaming import ingest

MODULES = [crossings, fish, habitat, hydrology, network, photos, records, reports, spatial, ingest]
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas")


def _jobs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            names = [p.name for p in params]
            # A job runs on (spark, tables_dir) alone; helpers with required
            # extra arguments are not jobs.
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            returns = sig.return_annotation
            if names[:2] == ["spark", "tables_dir"] and not extra_required and returns in ("DataFrame", "DataFrame | None"):
                out.append((f"{mod.__name__.split('.')[-1]}.{name}", fn))
    return out


JOBS = _jobs()


def test_job_list_is_complete():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, name, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.findall(plan), name


# Jobs that need a few columns of a wide table, and the most columns any of
# their scans may read.
NARROW_JOBS = {
    "barrier_scoring": (crossings.barrier_scoring, 12),
    "fish_life_stage": (fish.fish_life_stage, 4),
    "flow_longterm_mean": (hydrology.flow_longterm_mean, 4),
    "nearest_modelled_crossing": (spatial.nearest_modelled_crossing, 6),
}


@pytest.mark.parametrize("name", sorted(NARROW_JOBS))
def test_scans_read_only_needed_columns(spark, name):
    job, most = NARROW_JOBS[name]
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # Of the input tables; rows that a job has staged hold what it needs.
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\].*Location: [^\n]*/sf0.001/", plan)
    assert scans, name
    for cols in scans:
        assert len(cols.split(",")) <= most, (name, cols)


def test_latest_run_filter_reaches_the_scan(spark):
    plan = crossings.latest_model_run(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*model_run_id", plan)
