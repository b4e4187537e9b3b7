"""Site keys, watershed codes and crossing identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from troutline.functions.text import col_


def site_key_parts(local_name: str | Column) -> Column:
    """Split a habitat site key ``<crossing>_<us|ds>[_ef<n>]`` into its parts.

    The key is trimmed and lower-cased, ``ef_`` is repaired to ``ef`` and the
    text is split on runs of non-alphanumeric characters, so typed variants
    such as ``'100_US-ef_1 '`` give the same parts as ``'100_us_ef1'``.
    """
    cleaned = F.replace(F.lower(F.trim(col_(local_name))), F.lit("ef_"), F.lit("ef"))
    return F.array_remove(F.split(cleaned, "[^a-z0-9]+"), "")


def with_site_key(df, local_name: str = "local_name", prefix: str = ""):
    """Add ``local_name_clean``, ``site`` (bigint), ``location`` and ``ef``."""
    parts = site_key_parts(local_name)
    return df.withColumns(
        {
            f"{prefix}local_name_clean": F.nullif(F.array_join(parts, "_"), F.lit("")),
            f"{prefix}site": F.get(parts, 0).try_cast("bigint"),
            f"{prefix}location": F.get(parts, 1),
            f"{prefix}ef": F.get(parts, 2),
        }
    )


def clean_site_key(local_name: str | Column) -> Column:
    """Normalised site key: the parts of ``site_key_parts`` joined by '_'."""
    return F.nullif(F.array_join(site_key_parts(local_name), "_"), F.lit(""))


# Digit groups of the 45-digit provincial watershed code, left to right.
WATERSHED_CODE_GROUPS = [3, 6, 5, 5, 4, 4, 3, 3, 3, 3, 3, 3]


def format_watershed_code(code: str | Column) -> Column:
    """45 digits to dash-separated groups; any other text gives null."""
    c = col_(code)
    pieces, pos = [], 1
    for width in WATERSHED_CODE_GROUPS:
        pieces.append(F.substring(c, pos, width))
        pos += width
    return F.when(c.rlike("^[0-9]{45}$"), F.concat_ws("-", *pieces))
