"""Join helpers that keep null keys away from a single shuffle partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

_INT_BOUND = 2**31 - 1


def left_join_nonnull(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """Left join in which rows with a null key are spread, not piled up.

    A null key never matches, but a shuffle join still hashes every such row
    to the same partition; when most rows lack the key (untagged fish, forms
    without a field reference) that one task holds most of the data. Here a
    null key is replaced by a hash of the row's first other column, best its
    id, so no further columns are read, and a flag column keeps those
    rows from matching anything, so they are spread evenly and come out with
    null right-side columns. One pass over each input; the right-side key
    columns are dropped from the result.
    """
    present = F.lit(True)
    for k in left_keys:
        present = present & F.col(k).isNotNull()
    others = [c for c in left.columns if c not in left_keys] or left.columns
    salt = F.xxhash64(F.col(others[0]))
    types = {f.name: f.dataType for f in left.schema.fields}
    lcols = {"_jn_null": ~present}
    for i, k in enumerate(left_keys):
        dtype = types[k]
        if i == 0 and isinstance(dtype, (LongType,)):
            filler = salt
        elif i == 0 and isinstance(dtype, (IntegerType, ShortType, ByteType)):
            filler = F.pmod(salt, F.lit(_INT_BOUND)).cast(dtype)
        elif i == 0 and isinstance(dtype, StringType):
            filler = salt.cast("string")
        else:
            filler = F.lit(None).cast(dtype)
        lcols[f"_jn_k{i}"] = F.when(present, F.col(k)).otherwise(filler)
    lhs = left.withColumns(lcols)
    rhs = right.withColumn("_jn_null", F.lit(False))
    cond = [lhs["_jn_null"] == rhs["_jn_null"]] + [lhs[f"_jn_k{i}"] == rhs[rk] for i, rk in enumerate(right_keys)]
    joined = lhs.join(rhs, cond, "left")
    joined = joined.drop(lhs["_jn_null"]).drop(rhs["_jn_null"]).drop(*[f"_jn_k{i}" for i in range(len(left_keys))])
    for lk, rk in zip(left_keys, right_keys):
        if lk != rk:
            joined = joined.drop(rhs[rk])
    return joined
