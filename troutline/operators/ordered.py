"""Tables stored in a total order, and scans along that order.

Rows are range-partitioned, sorted and written once, one folder per range,
each row with its range and its place in it. Numbering, looking at the row
before and filling gaps all read that one table, so they agree on where each
row lies however often Spark runs the plan, and a key with a large share of
the rows spreads over many ranges. What crosses a range border is carried by
a table of one row per range.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from troutline.sources.workspace import checkpoint_root

# monotonically_increasing_id() counts a task's rows in its low 33 bits.
_ROW_BITS = 33


def ordered_rows(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` by ``order``, with ``_part`` (range, ascending) and ``_row`` (place in it, from 0).

    The ranges may fall differently each time this runs: write it, by
    ``_part``, before reading it twice. Readers of some ranges then open only
    their files.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_place", place)
    return rows.withColumns(
        {
            "_row": F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
            "_part": F.shiftright("_place", _ROW_BITS).cast("int"),
        }
    ).drop("_place")


def store_ordered(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``ordered_rows`` stored for the session's scans along that order."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/troutline/_stages/ordered-{uuid.uuid4().hex}"
    ordered_rows(df, order, partitions).write.partitionBy("_part").parquet(path)
    schema = StructType([*df.schema.fields]).add("_row", LongType()).add("_part", IntegerType())
    return spark.read.schema(schema).parquet(path)


def range_starts(stored: DataFrame) -> DataFrame:
    """``_part, _start, _count``: rows before each range and in it, a row per range."""
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    before = F.sum("_count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("_part", F.coalesce(before, F.lit(0)).alias("_start"), "_count")


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Gap-free 1..n numbering in a total ``order``, without a single-task window."""
    stored = store_ordered(df, order, partitions)
    starts = range_starts(stored).drop("_count")
    numbered = stored.join(F.broadcast(starts), "_part").withColumn(name, F.col("_row") + F.col("_start") + 1)
    return numbered.drop("_part", "_row", "_start")


def rows_at(stored: DataFrame, starts: DataFrame, first: int, last: int | None, name: str = "position") -> DataFrame:
    """Rows ``first`` to ``last`` (from 1, both included) of a stored order, with their position.

    Only the ranges that hold them are opened. A stretch past the end is
    empty or stops there.
    """
    first = max(first, 1)
    held = starts.where(F.col("_start") + F.col("_count") >= first)
    if last is not None:
        held = held.where(F.col("_start") < last)
    ends = held.agg(F.min("_part").alias("a"), F.max("_part").alias("b")).first()
    inside = F.col("_part").between(ends["a"], ends["b"]) if ends["a"] is not None else F.lit(False)
    position = F.col("_row") + F.col("_start") + 1
    rows = stored.where(inside).join(F.broadcast(starts.drop("_count")), "_part").withColumn(name, position)
    return rows.where(F.col(name).between(first, last) if last is not None else F.col(name) >= first).drop(
        "_part", "_row", "_start"
    )


def with_previous(
    df: DataFrame, key: str, order: list[str | Column], carry: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``previous``: a struct of ``carry`` from the row before, in ``order``, of the same ``key``.

    It is null on a key's first row.
    """
    stored = store_ordered(df, [key, *order], partitions)
    row = F.struct(F.col(key).alias("key"), F.struct(*carry).alias("row"))
    local = stored.withColumn("_before", F.lag(row).over(Window.partitionBy("_part").orderBy("_row")))
    lasts = stored.groupBy("_part").agg(F.max_by(row, "_row").alias("_last"))
    behind = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    before = F.coalesce("_before", "_carried")
    return (
        local.join(F.broadcast(behind), "_part")
        .withColumn("previous", F.when(before["key"] == F.col(key), before["row"]))
        .drop("_part", "_row", "_before", "_carried")
    )


def fill_from_next(
    df: DataFrame, cols: list[str], keys: list[str], order: list[str | Column], partitions: int | None = None
) -> DataFrame:
    """Fill nulls in ``cols`` from the next non-null row of the same ``keys`` in ``order``.

    Trailing nulls stay null. Each range fills its own rows; what the ranges
    after it hold for its last key is then carried back, over any number of
    ranges without a value.
    """
    stored = store_ordered(df, [*keys, *order], partitions)
    # Read backwards, so that the frame grows row by row instead of being summed anew.
    later = Window.partitionBy("_part", *keys).orderBy(F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    filled = stored.withColumns({f"_next{i}": F.last(c, ignorenulls=True).over(later) for i, c in enumerate(cols)})
    key, found = F.struct(*keys), F.struct(*[f"_next{i}" for i in range(len(cols))])
    edges = filled.groupBy("_part").agg(
        F.min_by(key, "_row").alias("first_key"), F.min_by(found, "_row").alias("found"), F.max_by(key, "_row").alias("last_key")
    )
    nothing = F.lit(None).cast(edges.schema["found"].dataType)
    offers = edges.select(F.col("first_key").alias("_key"), "_part", "found", F.lit(False).alias("asks"))
    asks = edges.select(F.col("last_key").alias("_key"), "_part", nothing.alias("found"), F.lit(True).alias("asks"))
    beyond = Window.partitionBy("_key").orderBy(-F.col("_part")).rangeBetween(Window.unboundedPreceding, -1)
    carried = offers.unionByName(asks).withColumns(
        {f"_far{i}": F.last(f"found._next{i}", ignorenulls=True).over(beyond) for i in range(len(cols))}
    )
    carried = carried.where("asks").drop("found", "asks")
    out = filled.join(F.broadcast(carried), "_part")
    ends = F.col("_key").eqNullSafe(key)
    return out.withColumns(
        {c: F.coalesce(f"_next{i}", F.when(ends, F.col(f"_far{i}"))) for i, c in enumerate(cols)}
    ).select(*df.columns)
