"""Differences between two states of a table, and logs of corrections to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troutline.operators.stage import stage


def changed_rows(old: DataFrame, new: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """``key, change, changed_columns`` of the rows that differ between two tables.

    ``change`` is ``added``, ``removed`` or ``changed``. Both tables have the
    same columns and each key once. Rows fall into hash buckets of their key,
    and every column of a bucket gets one checksum over both tables, in which
    equal values cancel out. Only rows of buckets with something left are
    then brought together and compared.
    """
    columns = [c for c in new.columns if c != key]
    both = old.select(*new.columns, F.lit(False).alias("_new")).unionByName(new.withColumn("_new", F.lit(True)))
    both = both.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    left = [F.bit_xor(F.xxhash64(F.col(key), F.coalesce(F.xxhash64(c), F.lit(0)), F.col(c).isNull())) != 0 for c in columns]
    alone = F.bit_xor(F.xxhash64(key)) != 0
    sums = both.groupBy("_bucket").agg(F.array(alone, *left).alias("_differs"))
    differing = stage(sums.where(F.array_contains("_differs", True)).select("_bucket"), "buckets")
    # At most one row per bucket.
    rows = both.join(F.broadcast(differing), "_bucket", "left_semi")
    row = F.struct(*columns)
    pairs = rows.groupBy(key).agg(
        F.first(F.when(~F.col("_new"), row), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("_new"), row), ignorenulls=True).alias("new"),
    )
    names = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]))
    matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select(key, change.alias("change"), F.when(matched, names).alias("changed_columns")).where(
        F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)
    )


def apply_corrections(df: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """``df`` with single fields replaced as a log of corrections says.

    ``log`` has ``number``, ``key``, ``column`` and ``value`` (text, read as the
    column's type). Per row and column the entry with the highest number
    counts. A null value blanks the field; a field without an entry keeps its
    value. Entries for unknown rows or columns, or for the key, change nothing.
    The log may be as large as the table.
    """
    last = log.groupBy(key, "column").agg(F.max(F.struct("number", "value")).alias("last"))
    # At most one entry per column of the table.
    known = last.where(F.col("column").isin(*df.columns))
    fixes = known.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column", "last.value"))).alias("_fixes"))

    def fixed(c: str, kind: str):
        value = F.col("_fixes")[c].cast(kind)
        return F.when(F.coalesce(F.map_contains_key("_fixes", c), F.lit(False)), value).otherwise(F.col(c)).alias(c)

    return df.join(fixes, key, "left").select(*[F.col(c) if c == key else fixed(c, kind) for c, kind in df.dtypes])
