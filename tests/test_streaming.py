"""Streaming ingest: the final stored table equals the batch result, with the
input arriving as several files, across a stop and a resume."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck
from troutline.streaming import ingest as S
from troutline.streaming import ingest_sql as Q


def _split(src_dir: str, table: str, order: str, parts: int, out_dir: str) -> list[str]:
    """Cut one input table into ``parts`` files by ``order`` (arrival order)."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{table}.parquet'").fetchone()[0]
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{table}_part{i}.parquet")
        con.execute(
            f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' ORDER BY {order} "
            f"LIMIT {n // parts + 1} OFFSET {i * (n // parts + 1)}) TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


def _stage_inputs(scratch: str, tables: str, table: str, order: str, parts: int, keep: int) -> str:
    inputs = os.path.join(scratch, "inputs")
    os.makedirs(inputs, exist_ok=True)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged, exist_ok=True)
    for p in _split(tables, table, order, parts, staged)[:keep]:
        os.replace(p, os.path.join(inputs, os.path.basename(p)))
    return inputs


@pytest.mark.parametrize(
    "job,table,order,sql",
    [
        (S.flow_ingest, "daily_flows", "flow_date, station", Q.FLOW_INGEST_SQL),
        (S.tag_read_stream, "tag_reads", "log_name, line_no", Q.TAG_READ_STREAM_SQL),
        (S.assessment_current_state, "crossing_assessments", "submitted_at, assessment_id", Q.ASSESSMENT_CURRENT_STATE_SQL),
    ],
)
def test_stream_equals_batch_after_resume(spark, scratch, job, table, order, sql):
    tables = data_dir("sf0.01")
    inputs = _stage_inputs(scratch, tables, table, order, parts=4, keep=2)
    if table == "crossing_assessments":
        duckdb.sql(f"COPY (SELECT * FROM '{tables}/crossing_ids.parquet') TO '{inputs}/crossing_ids.parquet' (FORMAT parquet)")
    out = os.path.join(scratch, "out")
    pattern = f"{table}_part*.parquet"
    job(spark, inputs, out_dir=out, pattern=pattern).count()
    # The rest of the files arrive after the first run stopped.
    staged = os.path.join(scratch, "staged")
    for name in sorted(os.listdir(staged)):
        os.replace(os.path.join(staged, name), os.path.join(inputs, name))
    job(spark, inputs, out_dir=out, pattern=pattern).count()
    result = job(spark, inputs, out_dir=out, pattern=pattern)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(tables), sql), table)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(S.flow_ingest, Q.FLOW_INGEST_SQL), (S.tag_read_stream, Q.TAG_READ_STREAM_SQL),
     (S.assessment_current_state, Q.ASSESSMENT_CURRENT_STATE_SQL)],
)
def test_stream_on_whole_table(spark, scratch, scale, job, sql):
    tables = data_dir(scale)
    got = job(spark, tables, out_dir=os.path.join(scratch, "out"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(tables), sql), job.__name__)


@pytest.mark.parametrize(
    "job,table,order,sql",
    [
        (S.flow_ingest, "daily_flows", "flow_date, station", Q.FLOW_INGEST_SQL),
        (S.tag_read_stream, "tag_reads", "log_name, line_no", Q.TAG_READ_STREAM_SQL),
        (S.assessment_current_state, "crossing_assessments", "assessment_id", Q.ASSESSMENT_CURRENT_STATE_SQL),
    ],
)
def test_table_stored_as_a_folder_of_parts(spark, scratch, job, table, order, sql):
    tables, inputs = data_dir("sf0.001"), os.path.join(scratch, "inputs")
    os.makedirs(os.path.join(inputs, f"{table}.parquet"))
    _split(tables, table, order, 3, os.path.join(inputs, f"{table}.parquet"))
    duckdb.sql(f"COPY (SELECT * FROM '{tables}/crossing_ids.parquet') TO '{inputs}/crossing_ids.parquet' (FORMAT parquet)")
    got = job(spark, inputs, out_dir=os.path.join(scratch, "out"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(tables), sql), table)


def test_waiting_files_share_a_batch(spark, scratch):
    tables = data_dir("sf0.001")
    inputs = _stage_inputs(scratch, tables, "tag_reads", "log_name, line_no", parts=4, keep=4)
    job = lambda: S.tag_read_stream(spark, inputs, out_dir=os.path.join(scratch, "out"), pattern="tag_reads_part*.parquet")
    assert_same_rows(rows_of_spark(job()), rows_of_duck(duck(tables), Q.TAG_READ_STREAM_SQL))
    (checkpoint,) = [d for d in os.listdir(os.path.join(scratch, "out")) if "checkpoint" in d]
    commits = os.path.join(scratch, "out", checkpoint, "commits")
    assert sorted(f for f in os.listdir(commits) if f.isdigit()) == ["0"]


def test_empty_keys_stay_the_same_row(spark, scratch):
    inputs, out = os.path.join(scratch, "inputs"), os.path.join(scratch, "out")
    row = "SELECT '  ' AS station, DATE '2020-01-02' AS flow_date, 1.5 AS value, 'E' AS symbol"
    os.makedirs(inputs)
    for i in range(2):  # the same made-up download twice, in two runs
        duckdb.sql(f"COPY ({row}) TO '{inputs}/flows{i}.parquet' (FORMAT parquet)")
        got = rows_of_spark(S.flow_ingest(spark, inputs, out_dir=out, pattern="flows*.parquet").select("station", "is_estimated"))
        assert got == [("", True)]
