"""Writers for submission sheets, per-key folders and map layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv_table(df: DataFrame, path: str, na: str = "", order: list[Column] | None = None) -> None:
    """Write a sheet as CSV with a header; null cells are written as ``na``.

    When ``order`` is given the rows are globally sorted (a range-partitioned
    sort, never a single task) and the part files keep that order.
    """
    if order:
        df = df.orderBy(*order)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", na)
        .option("emptyValue", na)
        .option("escape", '"')
        .csv(path)
    )


def write_by_key(df: DataFrame, key: str, path: str, na: str = "") -> None:
    """One CSV folder per value of ``key`` (``<path>/<key>=<value>/``)."""
    (
        df.write.mode("overwrite")
        .partitionBy(key)
        .option("header", True)
        .option("nullValue", na)
        .option("emptyValue", na)
        .option("escape", '"')
        .csv(path)
    )


def export_features(
    df: DataFrame,
    path: str,
    layer: str = "layer",
    lon: str = "lon",
    lat: str = "lat",
) -> None:
    """Write point features as GeoJSON lines, one folder per layer.

    Every row becomes one ``Feature`` with a lon/lat ``Point`` geometry and
    the remaining columns as properties; rows without coordinates get a null
    geometry, as GeoJSON allows.
    """
    props = [c for c in df.columns if c not in (layer, lon, lat)]
    geometry = F.when(
        F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates")),
    )
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            geometry.alias("geometry"),
            F.struct(*[F.col(c) for c in props]).alias("properties"),
        )
    )
    df.select(F.col(layer), feature.alias("value")).write.mode("overwrite").partitionBy(layer).text(path)
