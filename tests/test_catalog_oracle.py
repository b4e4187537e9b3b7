"""Flow and photo jobs against their reference SQL, plus the sketch tolerance."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.plans import catalog_sql as Q
from troutline.plans import hydrology as HY
from troutline.plans import photos as PH

CASES = {
    "flow_daily_climatology": (HY.flow_daily_climatology, Q.FLOW_DAILY_CLIMATOLOGY_SQL),
    "flow_longterm_mean": (HY.flow_longterm_mean, Q.FLOW_LONGTERM_MEAN_SQL),
    "flow_monthly_stats": (HY.flow_monthly_stats, Q.FLOW_MONTHLY_STATS_SQL),
    "flow_annual_screening": (HY.flow_annual_screening, Q.FLOW_ANNUAL_SCREENING_SQL),
    "photo_manifest": (PH.photo_manifest, Q.PHOTO_MANIFEST_SQL),
    "photo_locations": (PH.photo_locations, Q.PHOTO_LOCATIONS_SQL),
    "photo_routing": (PH.photo_routing, Q.PHOTO_ROUTING_SQL),
    "photo_size_listing": (PH.photo_size_listing, Q.PHOTO_SIZE_LISTING_SQL),
    "photo_duplicates": (PH.photo_duplicates, Q.PHOTO_DUPLICATES_SQL),
    "photo_completeness": (PH.photo_completeness, Q.PHOTO_COMPLETENESS_SQL),
    "photos_to_visits": (PH.photos_to_visits, Q.PHOTOS_TO_VISITS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


def test_flow_quantiles_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    got = {r.station: r for r in HY.flow_quantiles_approx(spark, tables).collect()}
    con = duck(tables)
    values = con.execute(
        "SELECT station, list(value ORDER BY value) FROM (SELECT DISTINCT ON (station, flow_date) * FROM daily_flows)"
        " WHERE value IS NOT NULL GROUP BY station"
    ).fetchall()
    assert set(got) == {s for s, _ in values}
    for station, vals in values:
        n = len(vals)
        row = got[station]
        assert row.n_values == n
        for p, q in [(0.1, row.q10), (0.5, row.q50), (0.9, row.q90)]:
            assert q in vals
            exact = math.ceil(p * n)
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n
