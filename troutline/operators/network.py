"""Tree operators for stream networks given as downstream pointers.

Everything here runs in a logarithmic number of rounds of distributed joins, and never
emits (segment, ancestor) pairs, which would grow with the square of the
path length on long main stems:

* ``path_to_outlet`` - pointers followed: each segment's outlet, depth,
  length below it and maxima along its path.
* ``nearest_marked_below`` - pointers followed: the first marked segment at
  or below each segment (for example the next barrier downstream).
* ``chain_below`` - pointers followed in a marked sub-tree, concatenating
  per-node arrays and sums along the path.
* ``euler_ranks`` + ``subtree_sums`` - an Euler tour of each tree, ranked by
  following pointers (list ranking), turns "sum over everything upstream"
  into a difference of two prefix sums. Prefix sums are computed in rank
  buckets with per-bucket offsets, so even one very large tree is spread
  over many tasks.
* ``upstream_ranked_values`` - exact medians and other quantiles over
  everything upstream, from the same prefix sums.

Each round is written to the session's checkpoint folder (see ``stage``): lineage stays
short and a lost executor costs one round, not the whole job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troutline.operators.joins import left_join_nonnull
from troutline.operators.ordered import with_previous
from troutline.operators.stage import remove_stored, stage, stage_rounds, store

# Pointer doubling follows 2^48 steps in so many rounds; only a loop is longer.
MAX_ROUNDS = 48
# Pointer doubling stores all rows in every round; more rows than these are thinned out first.
DOUBLED_ROWS = 1 << 18


def follow(
    state: DataFrame, key: list[str], to: list[str], merge: dict[str, Callable[[Column, Column], Column]], label: str, doubled_rows: int = DOUBLED_ROWS
) -> DataFrame:
    """Merge each row's values with those of every row that its pointers lead to.

    ``to`` names the ``key`` of the next row, or is null at the end. ``merge``
    says for each value how a row's own and the merged value after it combine.
    Returns ``key`` and the values.

    In each round a random quarter of the rows is taken out, no two of them in
    line, and the pointers to them lead past them. The few rows left are solved
    by pointer doubling. Then the others come back, last ones first, and need
    one look at the row after them. All rounds together thus store and shuffle
    a fixed multiple of the rows, however long the paths are.
    """
    spark, columns = state.sparkSession, [*key, *to, *merge]

    def drawn(names: list[str], n: int) -> Column:
        return F.xxhash64(*names, F.lit(n)).bitwiseAND(F.lit(1)) == 1

    def after(rows: DataFrame, later: DataFrame, how: str, pointers: list[str]) -> DataFrame:
        """``rows`` merged with the row of ``later`` that they point to, if there is one."""
        later = later.select(*[F.col(c).alias(f"_{c}") for c in [*key, *pointers, *merge]])
        met = F.col(f"_{key[0]}").isNotNull()
        same = [F.col(t) == F.col(f"_{k}") for t, k in zip(to, key)]
        return rows.join(later, same, how).select(
            *key,
            *[F.when(met, F.col(f"_{t}")).otherwise(F.col(t)).alias(t) for t in pointers],
            *[F.when(met, fn(F.col(c), F.col(f"_{c}"))).otherwise(F.col(c)).alias(c) for c, fn in merge.items()],
        )

    rounds: list[str] = []
    path, n = store(state.select(*columns), label)
    state = spark.read.parquet(path)
    while n > doubled_rows and len(rounds) < MAX_ROUNDS:
        i = len(rounds)
        past = F.col(to[0]).isNotNull() & ~drawn(to, i)
        out = F.col(to[0]).isNotNull() & ~drawn(key, i) & drawn(to, i)
        thinned = state.where(~out & ~past).unionByName(after(state.where(past), state.where(out), "left", to))
        rounds.append(path)
        path, n = store(thinned, label)
        state = spark.read.parquet(path)

    active = F.col(to[0]).isNotNull()
    double = lambda rows: rows.where(~active).unionByName(after(rows.where(active), rows, "inner", to))
    done = stage_rounds(state, active, double, label, MAX_ROUNDS).drop(*to)
    remove_stored(spark, path)
    if not rounds:
        return done
    solved = [store(done, label)[0]]
    for i in reversed(range(len(rounds))):
        rows = spark.read.parquet(rounds[i]).where(F.col(to[0]).isNotNull() & ~drawn(key, i) & drawn(to, i))
        back = after(rows, spark.read.parquet(*solved).where(drawn(key, i)), "inner", [])
        solved.append(store(back, label)[0])
        remove_stored(spark, rounds[i])
    return spark.read.parquet(*solved)


def _add(own: Column, after: Column) -> Column:
    return own + after


def _last(own: Column, after: Column) -> Column:
    return after


def with_parent(segments: DataFrame, id_col: str = "segment_id", down_col: str = "downstream_segment_id") -> DataFrame:
    """Add ``parent``: the downstream segment when it exists in the table, else null."""
    ids = segments.select(F.col(id_col).alias("_pid"), F.lit(True).alias("_present"))
    joined = left_join_nonnull(segments, ids, [down_col], ["_pid"])
    return joined.withColumn("parent", F.when(F.col("_present"), F.col(down_col))).drop("_present")


def path_to_outlet(nodes: DataFrame, sums: dict[str, Column], maxes: dict[str, Column]) -> DataFrame:
    """Outlet, node count and sums/maxima over the path from each node to its outlet.

    ``nodes`` has ``segment_id`` and ``parent``. Sums and maxima include the
    node itself and its outlet. Returns ``segment_id, outlet_id, n_path``
    plus one column per sum and maximum.
    """
    state = nodes.select(
        "segment_id",
        F.col("parent").alias("jump"),
        F.col("segment_id").alias("last"),
        F.lit(1).cast("long").alias("n_path"),
        *[expr.alias(name) for name, expr in sums.items()],
        *[expr.alias(name) for name, expr in maxes.items()],
    )

    add_known = lambda own, after: F.coalesce(own, F.lit(0.0)) + F.coalesce(after, F.lit(0.0))
    merge = {"last": _last, "n_path": _add, **dict.fromkeys(sums, add_known), **dict.fromkeys(maxes, F.greatest)}
    return follow(state, ["segment_id"], ["jump"], merge, "paths").withColumnRenamed("last", "outlet_id")


def nearest_marked_below(nodes: DataFrame, marked: Column) -> DataFrame:
    """First node at or below each node (following parents) where ``marked`` holds.

    Returns ``segment_id, marked_below`` (null when none is marked).
    """
    state = nodes.select(
        "segment_id",
        F.when(marked, F.lit(None).cast("long")).otherwise(F.col("parent")).alias("jump"),
        F.when(marked, F.col("segment_id")).alias("found"),
    )

    found = follow(state, ["segment_id"], ["jump"], {"found": _last}, "marked")
    return found.withColumnRenamed("found", "marked_below")


def chain_below(tree: DataFrame, items: str, total: str) -> DataFrame:
    """Concatenate arrays and add values along each node's path in a sub-tree.

    ``tree`` has ``node``, ``up`` (next node below, or null), ``items``
    (array) and ``total`` (double). Returns ``node, chain, chain_total``
    covering the node itself and every node below it, nearest first.
    """
    state = tree.select(
        "node", F.col("up").alias("jump"), F.col(items).alias("chain"), F.col(total).alias("chain_total")
    )

    return follow(state, ["node"], ["jump"], {"chain": F.concat, "chain_total": _add}, "chain")


def next_sibling(children: DataFrame, partitions: int | None = None) -> DataFrame:
    """The next child of the same parent in id order: ``segment_id, next_sibling``.

    A parent with an enormous number of children is spread over many tasks.
    """
    linked = with_previous(
        children.select("parent", "segment_id"), "parent", [F.desc("segment_id")], ["segment_id"], partitions
    )
    return linked.select("segment_id", F.col("previous.segment_id").alias("next_sibling"))


def euler_ranks(nodes: DataFrame) -> DataFrame:
    """Euler-tour ranks of each node: ``rank_down`` (entering) and ``rank_up`` (leaving).

    Ranks count tour steps to the end of the node's tree, so within one tree
    the nodes upstream of ``s`` are exactly those whose ``rank_down`` lies in
    ``(rank_up(s), rank_down(s)]``. Children are visited in id order.
    """
    children = nodes.where(F.col("parent").isNotNull()).select("segment_id", "parent")
    first_child = children.groupBy(F.col("parent").alias("segment_id")).agg(F.min(F.col("segment_id")).alias("first_child"))
    next_sib = next_sibling(children)
    n = nodes.select("segment_id", "parent").join(first_child, "segment_id", "left").join(next_sib, "segment_id", "left")
    down = n.select(
        F.col("segment_id").alias("node"),
        F.lit(0).alias("kind"),
        F.coalesce(F.col("first_child"), F.col("segment_id")).alias("snode"),
        F.when(F.col("first_child").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("skind"),
    )
    up = n.select(
        F.col("segment_id").alias("node"),
        F.lit(1).alias("kind"),
        F.coalesce(F.col("next_sibling"), F.col("parent")).alias("snode"),
        F.when(F.col("next_sibling").isNotNull(), F.lit(0)).when(F.col("parent").isNotNull(), F.lit(1)).alias("skind"),
    )
    state = (
        down.unionByName(up)
        .withColumn("d", F.when(F.col("snode").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))
    )

    state = follow(state, ["node", "kind"], ["snode", "skind"], {"d": _add}, "tour")
    return state.groupBy(F.col("node").alias("segment_id")).agg(
        F.max(F.when(F.col("kind") == 0, F.col("d"))).alias("rank_down"),
        F.max(F.when(F.col("kind") == 1, F.col("d"))).alias("rank_up"),
    )


def subtree_sums(ranked: DataFrame, values: list[str], bucket: int = 1 << 16) -> DataFrame:
    """Sum of each value over every node upstream of (and including) each node.

    ``ranked`` has ``segment_id, outlet_id, rank_down, rank_up`` and the
    value columns. Returns ``segment_id`` and ``up_<value>`` per value.
    """
    ev_down = ranked.select(
        "segment_id", "outlet_id", F.col("rank_down").alias("r"), F.lit(0).alias("kind"),
        *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v) for v in values],
    )
    ev_up = ranked.select(
        "segment_id", "outlet_id", F.col("rank_up").alias("r"), F.lit(1).alias("kind"), *[F.lit(0.0).alias(v) for v in values]
    )
    ev = ev_down.unionByName(ev_up).withColumn("b", (F.col("r") / F.lit(bucket)).cast("long"))
    # Added up before the running sums: one row per bucket is shuffled, not every event again.
    totals = ev.groupBy("outlet_id", "b").agg(*[F.sum(v).alias(v) for v in values])
    w_in = Window.partitionBy("outlet_id", "b").orderBy("r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.select("segment_id", "outlet_id", "kind", "r", "b", *[F.sum(v).over(w_in).alias(v) for v in values])
    w_off = Window.partitionBy("outlet_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("outlet_id", "b", *[F.coalesce(F.sum(v).over(w_off), F.lit(0.0)).alias(f"_o_{v}") for v in values])
    q = ev.join(offsets, ["outlet_id", "b"]).select(
        "segment_id", "kind", *[(F.col(v) + F.col(f"_o_{v}")).alias(v) for v in values]
    )
    agg = q.groupBy("segment_id").agg(
        *[
            (F.sum(F.when(F.col("kind") == 0, F.col(v))) - F.sum(F.when(F.col("kind") == 1, F.col(v)))).alias(f"up_{v}")
            for v in values
        ]
    )
    return agg


def upstream_ranked_values(
    items: DataFrame, wanted: DataFrame, low: int, high: int, digit_bits: int = 4, bucket: int = 1 << 16
) -> DataFrame:
    """The k-th smallest item value upstream of (and including) a node.

    ``items`` has ``outlet_id``, ``r`` (its node's ``rank_down``), an integer
    ``value`` from ``low`` to ``high`` and ``n``, how often the node has it. ``wanted`` has a node's
    ``segment_id, outlet_id, rank_down, rank_up`` and ``k``, counted from 0
    and below the number of items upstream. Returns ``segment_id, k, value``.

    The value is found digit by digit. Each round counts, between the node's
    two tour ranks, the items that match the digits known so far, from prefix
    sums over the tour: items and questions are only added up side by side,
    however many nodes an item lies upstream of.
    """
    base = 1 << digit_bits
    rounds = max(1, -(-(high - low).bit_length() // digit_bits))
    items = items.select("outlet_id", "r", "n", (F.col("value") - low).cast("long").alias("value"))
    asked = wanted.select("segment_id", "k", "outlet_id", "rank_down", "rank_up", F.col("k").alias("rest"), F.lit(0).cast("long").alias("known"))
    sums = [f"n{d}" for d in range(base)]
    for shift in range((rounds - 1) * digit_bits, -1, -digit_bits):
        digit = F.shiftright("value", shift).bitwiseAND(base - 1)
        ends = F.inline(F.array(*[F.struct(F.col(c).alias("r"), F.lit(s).alias("sign")) for c, s in (("rank_down", 1), ("rank_up", -1))]))
        added = items.select(
            "outlet_id",
            F.shiftright("value", shift + digit_bits).alias("known"),
            "r",
            F.lit(0).alias("sign"),
            F.lit(None).cast("long").alias("segment_id"),
            F.lit(None).cast("long").alias("k"),
            *[F.when(digit <= d, F.col("n")).otherwise(0).alias(f"n{d}") for d in range(base)],
        )
        probes = asked.select("outlet_id", "known", ends, "segment_id", "k", *[F.lit(0).cast("long").alias(c) for c in sums])
        events = added.unionByName(probes).withColumn("b", F.floor(F.col("r") / bucket))
        group = ["outlet_id", "known", "b"]
        totals = events.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums])
        earlier = Window.partitionBy("outlet_id", "known").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
        # Items of equal rank come before the questions at that rank.
        upto = Window.partitionBy(*group).orderBy("r", F.abs("sign")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counted = events.select(*group, "sign", "segment_id", "k", *[F.sum(c).over(upto).alias(c) for c in sums])
        found = (
            counted.where("sign <> 0")
            .join(offsets, group)
            .groupBy("segment_id", "k")
            .agg(F.array(*[F.sum(F.col("sign") * (F.col(c) + F.col(f"_{c}"))) for c in sums]).alias("upto"))
        )
        narrowed = asked.join(found, ["segment_id", "k"]).withColumn("digit", F.expr("size(filter(upto, n -> n <= rest))"))
        asked = stage(
            narrowed.select(
                *["segment_id", "k", "outlet_id", "rank_down", "rank_up"],
                F.expr("rest - if(digit = 0, 0, upto[digit - 1])").alias("rest"),
                (F.col("known") * base + F.col("digit")).alias("known"),
            ),
            "ranked-values",
        )
    return asked.select("segment_id", "k", (F.col("known") + low).alias("value"))
