"""Report and storage jobs: reference SQL, reruns and version restores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.plans import reports as R
from troutline.plans import reports_sql as Q
from troutline.sources.versions import VersionedTable

CASES = {
    "program_summary": (R.program_summary, Q.PROGRAM_SUMMARY_SQL),
    "permit_submission": (R.permit_submission, Q.PERMIT_SUBMISSION_SQL),
    "export_by_phase": (R.export_by_phase, Q.EXPORT_BY_PHASE_SQL),
    "snapshot_refresh": (R.snapshot_refresh, Q.SNAPSHOT_REFRESH_SQL),
    "cost_benefit_phase2": (R.cost_benefit_phase2, Q.COST_BENEFIT_PHASE2_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


def test_snapshot_kept_without_refresh(spark, scratch):
    tables = data_dir("sf0.01")
    first = R.snapshot_refresh(spark, tables, refresh=True, out_dir=scratch).count()
    # Reading without a refresh returns the stored copy even for other inputs.
    again = R.snapshot_refresh(spark, data_dir("sf0.001"), refresh=False, out_dir=scratch).count()
    assert first == again


def test_versions_restore(spark, scratch):
    tables = data_dir("sf0.01")
    n_before = R.assessment_versions(spark, tables, restore="before_qa", out_dir=scratch).count()
    n_after = VersionedTable(spark, scratch).read("after_qa").count()
    assert n_before >= n_after
    assert set(VersionedTable(spark, scratch).versions()) == {"before_qa", "after_qa"}
    # Rewriting a version replaces it instead of adding rows.
    R.assessment_versions(spark, tables, restore="before_qa", out_dir=scratch)
    assert VersionedTable(spark, scratch).read("before_qa").count() == n_before


def _features(folder):
    import glob
    import json

    out = []
    for f in glob.glob(f"{folder}/**/part-*", recursive=True):
        with open(f) as fh:
            out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_crossing_map_layer_points(spark, scratch):
    from troutline.plans import crossings_sql as CQ
    from troutline.plans import spatial as SP

    tables = data_dir("sf0.01")
    layer = R.crossing_map_layers(spark, tables, out_dir=scratch)
    rows = layer.collect()
    assert len({r.site_id for r in rows}) == len(rows) > 0
    sql = f"""
    WITH {CQ._SIZED}, {CQ._KEYED}
    SELECT site_id, arg_max(assessment_id, (date_time_start, assessment_id)) AS assessment_id
    FROM k WHERE source LIKE 'pscis_phase1%' AND site_id IS NOT NULL
      AND utm_zone IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
    GROUP BY site_id"""
    want = dict(duck(tables).sql(sql).fetchall())
    assert {r.site_id: r.assessment_id for r in rows} == want
    ll = {r.id: (r.lon, r.lat) for r in SP.project_to_lonlat(spark, tables).where("kind = 'assessment'").collect()}
    assert all(ll[r.assessment_id] == (r.lon, r.lat) for r in rows)
    assert all(r.data_link.endswith(f"/{r.site_id}") and r.priority[:1].isupper() for r in rows if r.priority)
    feats = _features(f"{scratch}/features")
    assert len(feats) == len(rows)
    assert all(f["type"] == "Feature" and f["geometry"]["type"] == "Point" for f in feats)


def test_habitat_map_layers(spark, scratch):
    tables = data_dir("sf0.01")
    layers = R.habitat_map_layers(spark, tables, out_dir=scratch)
    counts = {r.layer: r.n for r in layers.groupBy("layer").agg(F.count(F.lit(1)).alias("n")).collect()}
    cards = spark.read.parquet(f"{tables}/habitat_sites.parquet").distinct()
    assert counts["obstacle"] == cards.where("feature_type IS NOT NULL").count()
    fish = layers.where("layer = 'fish'")
    assert fish.select("local_name").distinct().count() == counts["fish"] > 0
    assert fish.where("lon IS NULL OR label IS NULL").count() == 0
    assert len(_features(f"{scratch}/features")) == sum(counts.values())


def test_crossing_cards_cover_every_assessment(spark):
    from troutline.plans import crossings as C

    tables = data_dir("sf0.01")
    cards = C.crossing_cards(spark, tables)
    n = spark.read.parquet(f"{tables}/crossing_assessments.parquet").select("assessment_id").distinct().count()
    assert cards.count() == n * len(C.CARD_LAYOUT)
    per = cards.groupBy("assessment_id").agg(F.collect_set("card_row").alias("rows"))
    assert per.where(F.size("rows") != len(C.CARD_LAYOUT)).count() == 0
    labels = [r.label_left for r in cards.where("card_row = 1").select("label_left").distinct().collect()]
    assert labels == [C.CARD_LAYOUT[0][0][0]]
    src = spark.read.parquet(f"{tables}/crossing_assessments.parquet").dropDuplicates(["assessment_id"])
    joined = cards.where("card_row = 2").join(src.select("assessment_id", "stream_name"), "assessment_id")
    assert joined.where(~F.col("value_left").eqNullSafe(F.col("stream_name"))).count() == 0
