"""Documents whose text statistics fit neither fixed limits nor their peers.

Five statistics of every text form a vector. For each language and source the
minimum-covariance-determinant estimate gives the centre and spread of the
three quarters of documents that lie closest together, so junk does not widen
the norm it is judged by. A document far from its group's centre, by
Mahalanobis distance, is rejected.

Everything is built from DataFrame functions. Texts are read once; the
estimation steps run over a narrow table of statistics and aggregate before
they shuffle, so a source with most of the rows is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import table
from troutline.operators.rows import bounded_broadcast
from troutline.operators.stage import stage

BLANK = r"[\\x20\\x09-\\x0D]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Hashes of 8-word windows, doubled up from single words; positions whose hash
# occurs again; words covered.
REPEATED = f"""
transform(array(slice(
  transform(array(transform(w, (x, i) -> xxhash64(x, get(w, i + 1)))), p ->
    transform(array(transform(p, (x, i) -> xxhash64(x, get(p, i + 2)))), q ->
      transform(q, (x, i) -> xxhash64(x, get(q, i + 4))))[0])[0], 1, greatest(size(w) - {WINDOW - 1}, 0))), h ->
if(size(array_distinct(h)) = size(h), 0L,
  aggregate(
    transform(array(sort_array(transform(h, (x, i) -> struct(x as x, i as i)))), s ->
      sort_array(transform(
        filter(s, (e, k) -> get(s, k - 1).x <=> e.x or get(s, k + 1).x <=> e.x), e -> e.i)))[0],
    struct(0L as n, 0 as till),
    (a, i) -> struct(a.n + i + {WINDOW} - greatest(i, a.till) as n, i + {WINDOW} as till),
    a -> a.n)))[0]
"""

TRAITS = {
    "length": "ln(n_words + 1)",
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "symbols": "ln(0.02 + n_symbols / (n_words + 1))",
    "same_lines": "ln(1 + n_dup_lines)",
    "repeats": "n_repeat_words / (n_words + 1)",
}
# Smallest standard deviation per trait, so that a trait which most documents
# share exactly does not turn any departure into an outlier.
FLOORS = (0.5, 0.1, 0.5, 0.5, 0.05)
N = len(TRAITS)
# Gauss-Jordan sweep over all pivots, which leaves the negative inverse.
INVERSE = f"""
transform(aggregate(sequence(0, {N - 1}), covariance, (a, k) ->
  transform(a, (r, i) -> transform(r, (x, j) -> case
    when i = k and j = k then -1 / x
    when i = k or j = k then x / a[k][k]
    else x - r[k] * a[k][j] / a[k][k] end))), r -> transform(r, x -> -x))
"""


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple = ("lang", "source")) -> DataFrame:
    """``id``, the group columns as text and five counts of every text.

    Words are runs of characters other than blanks. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside 8-word windows that occur again in the text (told apart by 64-bit
    hashes). A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"group{i}") for i, c in enumerate(group_cols)],
        text.alias("text"),
    )
    words = f"transform(array(array_remove(split(text, '{BLANK}+'), '')), w -> struct(size(w) as n, {REPEATED} as repeated))[0]"
    lines = "transform(array(filter(split(text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')), x -> size(x) - size(array_distinct(x)))[0]"
    return rows.select(
        "id",
        *[f"group{i}" for i in range(len(group_cols))],
        F.expr(words).alias("words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.expr(lines).cast("long").alias("n_dup_lines"),
    )


def _moments(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Count, means and products of the traits per group."""
    return rows.groupBy(*groups).agg(
        F.expr("count(1) as n"),
        *[F.expr(f"avg(t{i}) as m{i}") for i in range(N)],
        *[F.expr(f"avg(t{i} * t{j}) as p{i}{j}") for i in range(N) for j in range(i + 1)],
    )


def _spread(moments: DataFrame, groups: list[str], prior: float) -> DataFrame:
    """Centre ``m0`` to ``m4`` and inverse covariance ``inverse`` per group.

    The floors' variances are added to the covariance, which never becomes
    singular, and in small groups outweigh it: they count as ``prior`` rows.
    """
    cell = lambda i, j: (
        f"(p{max(i, j)}{min(i, j)} - m{i} * m{j}) * n / (n + {prior}) + {FLOORS[i] ** 2 if i == j else 0.0}D"
    )
    covariance = ", ".join(f"array({', '.join(cell(i, j) for j in range(N))})" for i in range(N))
    return moments.selectExpr("*", f"array({covariance}) as covariance").selectExpr(
        *[f"{g} as _{g}" for g in groups], *[f"m{i}" for i in range(N)], f"{INVERSE} as inverse"
    )


DISTANCE = "sqrt(greatest(0D, {}))".format(
    " + ".join(
        f"{1 if i == j else 2} * inverse[{i}][{j}] * (t{i} - m{i}) * (t{j} - m{j})" for i in range(N) for j in range(i + 1)
    )
)


def robust_distances(rows: DataFrame, groups: list[str], keep: float = 0.75, steps: int = 4, prior: float = 50.0) -> DataFrame:
    """``rows`` (with traits ``t0`` to ``t4``) and ``distance`` from the robust
    centre of their group.

    Each concentration step estimates centre and covariance from the ``keep``
    share of rows that were closest before, which never raises the
    determinant; the first starts from all rows' medians.
    """
    medians = rows.groupBy(*groups).agg(*[F.percentile_approx(f"t{i}", 0.5).alias(f"m{i}") for i in range(N)])
    flat = [[1 / FLOORS[i] ** 2 if i == j else 0.0 for j in range(N)] for i in range(N)]
    centre = medians.select(*[F.col(g).alias(f"_{g}") for g in groups], *[f"m{i}" for i in range(N)], F.lit(flat).alias("inverse"))
    names = rows.columns
    for _ in range(steps):
        measured = _measure(rows, groups, stage(centre, "quality-centre")).select(*names, "distance")
        limits = measured.groupBy(*groups).agg(F.percentile_approx("distance", keep, 1000).alias("_limit"))
        # A row per group: sent to the rows, so a large source is never gathered.
        near = measured.join(bounded_broadcast(stage(limits, "quality-limits")), groups).where(F.col("distance") <= F.col("_limit"))
        centre = _spread(_moments(near, groups), groups, prior)
    return _measure(rows, groups, stage(centre, "quality-centre")).select(*names, "distance")


def _measure(rows: DataFrame, groups: list[str], centre: DataFrame) -> DataFrame:
    same = F.lit(True)
    for g in groups:
        same &= F.col(g) == F.col(f"_{g}")
    return rows.join(bounded_broadcast(centre), same).withColumn("distance", F.expr(DISTANCE))


def judge_quality(
    documents: DataFrame,
    max_distance: float = 6.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple = ("lang", "source"),
) -> DataFrame:
    """Counts and verdict per document: ``id_col, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, distance, base_failed, kept``.

    One row per input row. ``base_failed`` marks texts of fewer than 20 words
    or with over 30 % of words in repeated windows; others are kept unless
    their distance exceeds ``max_distance``. Nulls in a group column form a
    group, and a null text is empty. Other columns are ignored.
    """
    groups = [f"group{i}" for i in range(len(group_cols))]
    counts = stage(text_statistics(documents, id_col, text_col, group_cols), "quality-counts").select(
        "id",
        *groups,
        F.col("words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"),
    )
    traits = counts.withColumns({f"t{i}": F.expr(e).cast("double") for i, e in enumerate(TRAITS.values())})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return robust_distances(traits, groups).select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "distance",
        failed.alias("base_failed"),
        (~failed & (F.col("distance") <= max_distance)).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judge_quality(table(spark, tables_dir, "documents"))
