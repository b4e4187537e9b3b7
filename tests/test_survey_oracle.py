"""Site-card and fish jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.plans import fish as FI
from troutline.plans import habitat as H
from troutline.plans import survey_sql as Q

CASES = {
    "site_key_audit": (H.site_key_audit, Q.SITE_KEY_AUDIT_SQL),
    "habitat_summary": (H.habitat_summary, Q.HABITAT_SUMMARY_SQL),
    "habitat_priorities": (H.habitat_priorities, Q.HABITAT_PRIORITIES_SQL),
    "site_submission_sheets": (H.site_submission_sheets, Q.SITE_SUBMISSION_SHEETS_SQL),
    "fish_life_stage": (FI.fish_life_stage, Q.FISH_LIFE_STAGE_SQL),
    "fish_tag_join": (FI.fish_tag_join, Q.FISH_TAG_JOIN_SQL),
    "electrofishing_catch": (FI.electrofishing_catch, Q.ELECTROFISHING_CATCH_SQL),
    "fish_collection_summary": (FI.fish_collection_summary, Q.FISH_COLLECTION_SUMMARY_SQL),
    "sampling_effort": (FI.sampling_effort, Q.SAMPLING_EFFORT_SQL),
    "fish_density": (FI.fish_density, Q.FISH_DENSITY_SQL),
    "multipass_abundance": (FI.multipass_abundance, Q.MULTIPASS_ABUNDANCE_SQL),
    "species_by_site": (FI.species_by_site, Q.SPECIES_BY_SITE_SQL),
    "width_class_shares": (FI.width_class_shares, Q.WIDTH_CLASS_SHARES_SQL),
    "length_histogram": (FI.length_histogram, Q.LENGTH_HISTOGRAM_SQL),
    "density_box_stats": (FI.density_box_stats, Q.DENSITY_BOX_STATS_SQL),
    "depletion_estimate": (FI.depletion_estimate, Q.DEPLETION_ESTIMATE_SQL),
    "fish_ingest": (FI.fish_ingest, Q.FISH_INGEST_SQL),
    "site_card_prepare": (H.site_card_prepare, Q.SITE_CARD_PREPARE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


def test_qa_tag_sample_is_exact_repeatable_and_stable(spark):
    tables = data_dir("sf0.01")
    tagged = FI.distinct_fish(spark, tables).where("row_id IS NOT NULL")
    n = tagged.count()
    first = FI.qa_tag_sample(spark, tables)
    rows = first.collect()
    assert len(rows) == int(n * 0.15)
    assert len({r.fish_id for r in rows}) == len(rows) and all(r.row_id is not None for r in rows)
    assert [r.row_id for r in rows] == sorted(r.row_id for r in rows)
    assert [r.fish_id for r in FI.qa_tag_sample(spark, tables).collect()] == [r.fish_id for r in rows]
    # A larger prop over the same fish keeps every fish of the smaller sample:
    # the choice is a fixed ranking of the ids, cut at floor(n * prop).
    wider = {r.fish_id for r in FI.qa_tag_sample(spark, tables, prop=0.3).collect()}
    assert {r.fish_id for r in rows} <= wider
