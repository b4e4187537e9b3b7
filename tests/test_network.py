"""Network jobs against brute-force recursive SQL, and tree operators on small
hand-built networks."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.operators import network
from troutline.operators.network import euler_ranks, follow, path_to_outlet, subtree_sums, with_parent
from troutline.operators.stage import stage_rounds
from troutline.plans import network as N
from troutline.plans import network_sql as Q
from troutline.sources.workspace import checkpoint_root

CASES = {
    "segment_outlet_paths": (N.segment_outlet_paths, Q.SEGMENT_OUTLET_PATHS_SQL),
    "accessible_segments": (N.accessible_segments, Q.ACCESSIBLE_SEGMENTS_SQL),
    "upstream_habitat": (N.upstream_habitat, Q.UPSTREAM_HABITAT_SQL),
    "habitat_below_barriers": (N.habitat_below_barriers, Q.HABITAT_BELOW_BARRIERS_SQL),
    "barrier_chain": (N.barrier_chain, Q.BARRIER_CHAIN_SQL),
    "remediation_gain": (N.remediation_gain, Q.REMEDIATION_GAIN_SQL),
    "habitat_long": (N.habitat_long, Q.HABITAT_LONG_SQL),
    "channel_width_model": (N.channel_width_model, Q.CHANNEL_WIDTH_MODEL_SQL),
    "upstream_catchment": (N.upstream_catchment, Q.UPSTREAM_CATCHMENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql), name)


def test_subtree_sums_on_a_small_forest(spark):
    # Two trees: 1 <- 2 <- 4, 1 <- 3, and 10 <- 11; 99 points to a missing segment.
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (10, None), (11, 10), (99, 12345)]
    seg = spark.createDataFrame(rows, "segment_id long, downstream_segment_id long")
    nodes = with_parent(seg).withColumn("v", F.col("segment_id").cast("double"))
    paths = path_to_outlet(nodes, sums={"s": F.col("v")}, maxes={"mx": F.col("v")})
    got = {r.segment_id: (r.outlet_id, r.n_path, r.s, r.mx) for r in paths.collect()}
    assert got[4] == (1, 3, 7.0, 4.0) and got[11] == (10, 2, 21.0, 11.0) and got[99] == (99, 1, 99.0, 99.0)
    ranked = nodes.join(paths.select("segment_id", "outlet_id"), "segment_id").join(euler_ranks(nodes), "segment_id")
    sums = {r.segment_id: r.up_v for r in subtree_sums(ranked, ["v"], bucket=2).collect()}
    assert sums == {1: 10.0, 2: 6.0, 3: 3.0, 4: 4.0, 10: 21.0, 11: 11.0, 99: 99.0}


def test_subtree_sums_shuffle_the_tour_once(spark):
    ranked = spark.createDataFrame([(1, 1, 4, 1, 2.0), (2, 1, 3, 2, 3.0)], "segment_id long, outlet_id long, rank_down long, rank_up long, v double")
    sums = subtree_sums(ranked, ["v"])
    assert {r.segment_id: r.up_v for r in sums.collect()} == {1: 5.0, 2: 3.0}
    # One window for the running sums over all segments, one for the few bucket totals.
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 2


def test_barrier_network_stores_what_its_sums_need(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(N, "stage", lambda df: stored.append(df.columns) or df)
    tables = data_dir("sf0.001")
    N._build_barrier_network(spark, tables, N._model_crossings(spark, tables))
    (columns,) = stored
    assert len(columns) <= 12 and not {"wscode", "lake_ha", "km_0_3", "path_m"} & set(columns)


def test_long_paths_store_a_few_times_their_rows(spark, monkeypatch):
    # One river of 3,000 segments with a side stream at every third.
    below = {i: i - 1 if i else None for i in range(3000)} | {10_000 + i: i for i in range(0, 3000, 3)}
    rows = [(i, to, [i], float(i)) for i, to in below.items()]
    state = spark.createDataFrame(rows, "id long, to long, first array<long>, most double")
    stored = []

    def counted(df, label, condition=None):
        path, n = store(df, label, condition)
        stored.append(n)
        return path, n

    store = network.store
    monkeypatch.setattr(network, "store", counted)
    merge = {"first": lambda own, after: F.slice(F.concat(own, after), 1, 3), "most": F.greatest}
    got = {r.id: (r.first, r.most) for r in follow(state, ["id"], ["to"], merge, "river", doubled_rows=500).collect()}
    line = lambda i: [i, *range(below[i] if below[i] is not None else 0, -1, -1)] if i else [0]
    assert got == {i: (line(i)[:3], float(i)) for i in below}
    assert len(stored) > 4 and sum(stored) < 6 * len(below)


def test_power_fit_leaves_the_common_line_row_by_row(spark):
    # Group "a": y = 2 + 0.5 x exactly; group "b": one row; "c" has none.
    rows = [("a", x, 2.0 + 0.5 * x) for x in (0.0, 1.0, 2.5, 4.0)] + [("b", 1.0, 5.0)]
    train = spark.createDataFrame(rows, "g string, x double, y double")
    own, _ = N.power_fits(train, "g", pooled_weight=1e-9)
    a = {r.g: r for r in own.collect()}["a"]
    assert a.n_fit == 4 and abs(a.exponent - 0.5) < 1e-6 and abs(a.log_coef - 2.0) < 1e-6
    common = np.polyfit([r[1] for r in rows], [r[2] for r in rows], 1)
    at_one = []
    for weight in (1e-9, 1.0, 5.0, 1e9):
        fits, (log_coef, exponent) = N.power_fits(train, "g", weight)
        assert np.allclose((exponent, log_coef), common)
        b = {r.g: r for r in fits.collect()}["b"]
        at_one.append(b.log_coef + b.exponent)
    assert at_one == sorted(at_one, reverse=True) and abs(at_one[-1] - sum(common)) < 1e-6


def test_next_sibling_spreads_a_parent_with_many_children(spark):
    from troutline.operators.network import next_sibling

    # One parent (0) holds most children, so its siblings span several range partitions.
    rows = [(i, 0) for i in range(1, 400)] + [(1000 + i, 7) for i in range(5)] + [(2000, 9)]
    children = spark.createDataFrame(rows, "segment_id long, parent long")
    got = {r.segment_id: r.next_sibling for r in next_sibling(children, partitions=8).collect()}
    want = {}
    by_parent = {}
    for sid, par in sorted(rows, key=lambda t: (t[1], t[0])):
        by_parent.setdefault(par, []).append(sid)
    for sids in by_parent.values():
        for a, b in zip(sids, sids[1:] + [None]):
            want[a] = b
    assert got == want


def test_only_the_last_round_stays_on_disk(spark):
    folder = f"{checkpoint_root(spark)}/troutline/_stages"
    numbers = spark.range(10).withColumn("left", F.col("id"))
    fewer = lambda state: state.withColumn("left", F.greatest(F.col("left") - 2, F.lit(0)))
    done = stage_rounds(numbers, F.col("left") > 0, fewer, "counting-down", 5)
    assert done.agg(F.count("left"), F.max("left")).first() == (10, 0)
    kept = glob.glob(f"{folder.removeprefix('file:')}/counting-down-*")
    assert len(kept) == 1
    with pytest.raises(ValueError):
        stage_rounds(numbers, F.col("left") > 0, fewer, "counting-down", 4)
