"""Row selection and bounded lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a lookup whose size is checked first.

    Lookups that are fixed by design (thresholds, polygons) are counted up to
    ``max_rows + 1``; above that bound the frame is returned as is and Spark
    plans an ordinary shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the smallest by ``order``, then by the other columns.

    Written as ``min(struct(...))`` so Spark aggregates partially before the
    shuffle: a key holding a large share of the rows never lands whole in one
    task, unlike a window over that key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def drop_empty(df: DataFrame) -> DataFrame:
    """Remove rows whose cells are all null, then columns holding no value.

    Which columns hold a value is found with one aggregate over the rows.
    """
    rows = df.dropna(how="all")
    if not rows.columns:
        return rows
    filled = rows.agg(*[F.max(F.col(f"`{c}`").isNotNull()).alias(f"c{i}") for i, c in enumerate(rows.columns)]).first()
    keep = [c for i, c in enumerate(rows.columns) if filled is not None and filled[f"c{i}"]]
    return rows.select(*[F.col(f"`{c}`") for c in keep])


def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that differ between two tables of the same columns, with copies
    counted: each surplus copy is one row, tagged ``only_in`` = ``left`` or
    ``right``. An empty result means the tables hold the same rows."""
    b = b.select(*a.columns)
    return a.exceptAll(b).withColumn("only_in", F.lit("left")).unionByName(
        b.exceptAll(a).withColumn("only_in", F.lit("right"))
    )


def conform_to_template(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """A sheet in the exact column order of a template, every value as text.

    ``renames`` maps our column names to template names first; template
    columns we lack are null, and columns the template does not name are
    dropped.
    """
    for old, new in (renames or {}).items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    have = set(df.columns)
    return df.select(
        *[(F.col(f"`{c}`").cast("string") if c in have else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def transpose(df: DataFrame, header: str, names: list[str]) -> DataFrame:
    """Swap rows and columns of a report table: ``header`` values become
    column names and the other column names the ``field`` column.

    ``names`` are the header values to show, in order; a null header is
    called ``NA``. Values of repeated headers all stay, as a list: every cell
    is an array, empty where a header has no row.
    """
    shown = F.coalesce(F.col(header).cast("string"), F.lit("NA"))
    others = [c for c in df.columns if c != header]
    long = df.select(shown.alias("_h"), *[F.col(c).cast("string") for c in others]).unpivot("_h", others, "field", "_v")
    wide = long.groupBy("field").pivot("_h", names).agg(F.collect_list("_v"))
    order = F.array_position(F.lit(others), F.col("field"))
    return wide.withColumn("_o", order).orderBy("_o").drop("_o")


def apply_overrides(df: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Set chosen fields of chosen rows from a patch table.

    ``patches`` has ``key`` (one row per key) and any of ``df``'s columns;
    a patched row takes the patch's value for every patch column, a null in
    the patch included (so a field can be blanked). Other rows are left as
    they are. The patch table is joined, not collected, so it may be large.
    """
    cols = [c for c in patches.columns if c != key and c in df.columns]
    p = patches.select(F.col(key).alias("_pk"), F.lit(True).alias("_patched"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    j = df.join(p, df[key] == p["_pk"], "left")
    out = j.withColumns({c: F.when(F.col("_patched"), F.col(f"_p_{c}").cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols})
    return out.select(*df.columns)


def normalize_nulls(df: DataFrame, negative_to_null: list[str] = (), null_to_blank: list[str] = ()) -> DataFrame:
    """Sheet clean-up: negative numbers in ``negative_to_null`` become null
    (as instruments write -9999 for no reading), and nulls in
    ``null_to_blank`` become empty text."""
    cols = {c: F.when(F.col(c) >= 0, F.col(c)) for c in negative_to_null}
    cols.update({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in null_to_blank})
    return df.withColumns(cols) if cols else df


def distinct_counts(df: DataFrame, cols: list[str]) -> dict:
    """Distinct values of each column and distinct rows over ``cols``, with
    null counted as a value, from two aggregations (no rows reach the
    driver, only the counts)."""
    per_col = df.agg(
        *[
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"c{i}")
            for i, c in enumerate(cols)
        ]
    ).first()
    rows = df.select(*cols).distinct().count()
    out = {c: int(per_col[f"c{i}"] or 0) for i, c in enumerate(cols)}
    out["_rows"] = rows
    return out


def full_join_all(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join of several tables on the same key columns (for
    example species lists from several sources side by side); a key found
    in any table gives one row, with nulls where a table lacks it. Key
    columns should be unique within each table, or rows fan out."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, keys, "full")
    return out


def extend_lookup(lookup: DataFrame, rows: list[tuple]) -> DataFrame:
    """A lookup table with a few literal rows appended (for example a code
    for 'No Fish Caught' or a hybrid that the source list lacks); ``rows``
    follow the lookup's column order."""
    extra = lookup.sparkSession.createDataFrame(rows, lookup.schema)
    return lookup.unionByName(extra)
