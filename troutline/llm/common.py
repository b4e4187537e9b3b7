"""Helpers shared by the text operators: Arrow batches and published files.

Tasks read texts in Arrow batches cut into small slices, so a worker holds
few texts at a time however long they are. Lookup data that every task needs
(rule lists, benchmark windows) is written to the shared checkpoint folder
and handed to executors by ``SparkContext.addFile``; an executor that joins
later fetches it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from troutline.sources.workspace import checkpoint_root

SLICE_ROWS = 512


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, make: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` over small slices.

    ``make`` takes an iterator of record batches and yields, per output
    batch, a list of columns in the order of ``schema`` (a DDL string);
    values are converted to the declared Arrow types.
    """
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    arrow = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in make(slices(batches)):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, parsed)


def publish(spark: SparkSession, data: bytes, label: str) -> str:
    """Write ``data`` to the shared checkpoint folder and hand it to every
    executor; tasks open it under ``SparkFiles.get(<returned name>)``."""
    name = f"{label}-{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/troutline/_files/{name}"
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath)
    try:
        for start in range(0, len(data), 1 << 22):
            out.write(bytearray(data[start : start + (1 << 22)]))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


def bounded_slices(df: DataFrame, size: str, key: str, max_bytes: int) -> Iterator[tuple[list, bool]]:
    """Rows of a lookup table in slices of about ``max_bytes`` each, and
    whether more slices follow.

    The table's size is summed first; a larger table comes as several hash
    slices, fetched one after another, so the driver never holds it whole.
    Callers go over their data once per slice. ``size`` is an SQL expression
    for a row's bytes, ``key`` one for the value that decides the slice.
    """
    total = df.agg(F.sum(F.expr(size)).alias("n")).first()["n"] or 0
    count = 1 + int(2 * total // max_bytes) if total > max_bytes else 1
    for i in range(count):
        yield df.where(F.pmod(F.xxhash64(F.expr(key)), F.lit(count)) == i).collect(), i + 1 < count
