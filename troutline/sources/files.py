"""File sources: CSV sheets, recursive file listings, raw reader logs and
image catalogues.

Field programmes deliver some inputs as loose files rather than tables.
These readers turn them into DataFrames with Spark's own file sources, so a
folder of thousands of files is listed and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

BYTES_PER_MB = 1024 * 1024
BYTE_ORDER_MARK = "\ufeff"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    na_values: tuple[str, ...] = ("NA",),
    multiline: bool = True,
) -> DataFrame:
    """CSV sheets (a file, a folder or a glob) as one table.

    Every field is read as text, trimmed, and empty cells or any of
    ``na_values`` become null; a byte-order mark before the first header is
    dropped. With ``schema`` the columns are then cast by name (by position
    when there is no header), and text that does not parse becomes null.
    Without a header, columns are named ``X1, X2, ...``.

    Quoted fields may hold line breaks when ``multiline`` is on; such files
    cannot be split, so each file is read by one task. Turn it off for very
    large single files without embedded line breaks.
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    raw = reader.csv(path)
    names = [c.lstrip(BYTE_ORDER_MARK).strip() for c in raw.columns]
    if not header:
        names = [f"X{i + 1}" for i in range(len(raw.columns))]
    cleaned = []
    for src, name in zip(raw.columns, names):
        v = F.trim(F.col(f"`{src}`"))
        if src == raw.columns[0]:
            v = F.ltrim(F.regexp_replace(v, f"^{BYTE_ORDER_MARK}", ""))
        cleaned.append(F.when((v == "") | v.isin(*na_values), F.lit(None).cast(StringType())).otherwise(v).alias(name))
    df = raw.select(*cleaned)
    if schema is None:
        return df
    fields = schema.fields
    if header:
        return df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )
    return df.select(
        *[
            (F.col(df.columns[i]) if i < len(df.columns) else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(fields)
        ]
    )


def list_files(spark: SparkSession, root: str, name_pattern: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively), with size in bytes and MB.

    Returns ``path, relative_path, folder, name, size_bytes, size_mb,
    modified_at``; ``name_pattern`` is a regular expression the file name
    must contain. Only file metadata is read: the content column of the
    binary file source is never selected, so files are not opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    prefix = root.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), r"^file:", ""), r"^/*", "/")
    rel = F.when(rel.startswith(prefix + "/"), F.substring(rel, len(prefix) + 2, 1 << 30)).otherwise(F.col("path"))
    out = files.select(
        "path",
        rel.alias("relative_path"),
        F.regexp_extract(rel, r"^(.*)/[^/]+$", 1).alias("folder"),
        name.alias("name"),
        "size_bytes",
        (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb"),
        "modified_at",
    )
    if name_pattern:
        out = out.where(F.col("name").rlike(name_pattern))
    return out


def read_reader_logs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of headerless PIT-tag reader logs, numbered within each file.

    Returns ``log_name`` (the file name without extension), ``line_no``
    (1-based, in file order) and ``line``. Lines are numbered here, before
    any filtering, because fish records point at a log line by its number.
    Each log is read whole by one task (logs are bounded by the reader's
    memory), so numbering needs no ordering across tasks. A final line
    break does not make an extra empty line.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("log_name"),
        F.regexp_replace(F.col("value"), r"(\r?\n)$", "").alias("value"),
    )
    return raw.select("log_name", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line")).select(
        "log_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def flatten_asset_catalog(
    spark: SparkSession,
    path: str,
    url_prefix: str,
    viewer_base: str,
    region: str | None = None,
) -> DataFrame:
    """Image assets of a STAC item collection as one row per item.

    ``path`` holds GeoJSON item collections (``features`` arrays). Each
    feature's ``assets.image.href`` is stripped of ``url_prefix`` and split
    on ``/`` into region, watershed group, year and item. ``link_view`` is
    ``viewer_base`` followed by the asset URL, except for elevation models
    (file stem ``dsm`` or ``dtm``), which get ``-``; ``link_download`` is the
    asset URL. ``region`` keeps one region only.
    """
    feats = spark.read.option("multiLine", "true").json(path).select(F.explode("features").alias("f"))
    href = F.col("f.assets.image.href")
    stub = F.split(F.when(href.startswith(url_prefix), F.substring(href, len(url_prefix) + 1, 1 << 30)).otherwise(href), "/")
    stem = F.regexp_extract(href, r"([^/]+?)(\.[^./]*)?$", 1)
    out = feats.where(href.isNotNull()).select(
        F.get(stub, 0).alias("region"),
        F.get(stub, 1).alias("watershed_group"),
        F.get(stub, 2).alias("year"),
        F.get(stub, 3).alias("item"),
        F.when(stem.isin("dsm", "dtm"), F.lit("-")).otherwise(F.concat(F.lit(viewer_base), href)).alias("link_view"),
        href.alias("link_download"),
    )
    if region is not None:
        out = out.where(F.col("region") == region)
    return out
