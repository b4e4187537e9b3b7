"""Training shards that all carry the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked; the rank
as a fraction of the source's size spreads every source evenly over 0 to 1.
Sorting all rows by that fraction interleaves the sources in proportion, and
cutting the order into equal runs gives shards with the same mixture.

Both rankings use buckets of an evenly spread number (the hash, then the
fraction): counts per bucket give each bucket's first rank, and rows are
numbered inside small buckets only, so a source holding most rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troutline.llm.common import table
from troutline.operators.stage import stage

BUCKET_ROWS = 5_000


def _numbered(df: DataFrame, groups: list[str], spread: Column, order: list[str], buckets: int, name: str) -> DataFrame:
    """Gap-free numbers from 0 within ``groups`` in ``order``, which begins
    with a value that rises with ``spread`` (0 to 1). Adds ``name`` and the
    group's size, ``name_total``."""
    rows = df.withColumn("_bucket", F.least(F.floor(spread * buckets), F.lit(buckets - 1)).cast("int"))
    counts = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_at{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias(f"{name}_total"),
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)) - 1
    match = F.col("_bucket") == F.col("_at")
    for i, g in enumerate(groups):
        match &= F.col(g) == F.col(f"_at{i}")
    return (
        rows.withColumn("_inside", inside)
        .join(offsets, match)
        .withColumn(name, F.col("_first") + F.col("_inside"))
        .drop("_inside", "_first", "_bucket", "_at", *[f"_at{i}" for i in range(len(groups))])
    )


def shard_rows(
    documents: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot``, one row per input row.

    Shard sizes differ by one row at most, and ``slot`` numbers a shard's rows
    from 0. ``size`` is the text's UTF-8 bytes plus 1. Null sources are one
    source; a null text counts as empty. Repeated ids are told apart by their
    text; rows equal in both are interchangeable. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(
        documents.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("crc"),
        ).withColumn("hash", F.xxhash64(F.lit(seed), "id", "crc", "size")),
        "shard-rows",
    )
    total = rows.count()
    buckets = 1 + total // BUCKET_ROWS
    unit = lambda h: h / F.lit(2.0**64) + 0.5
    ranked = _numbered(rows, ["source"], unit(F.col("hash")), ["hash", "id", "crc"], buckets, "rank")
    # A shift per source keeps many small sources from meeting at one fraction.
    shift = unit(F.xxhash64(F.lit(seed), "source"))
    spread = ranked.withColumn("place", (F.col("rank") + shift) / F.col("rank_total"))
    placed = _numbered(
        spread.withColumn("all", F.lit(0)), ["all"], F.col("place"), ["place", "source", "hash", "id", "crc"], buckets, "slot_all"
    )
    shard = F.floor(F.col("slot_all") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(shard * F.lit(total) / F.lit(shards))
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        shard.alias("shard"),
        (F.col("slot_all") - first).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = shard_rows(table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
