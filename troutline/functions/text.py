"""Text clean-up used across forms: trimming, squishing, casing, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(F.trim(col_(c)), r"\s+", " ")


def norm_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased text for case-insensitive comparison."""
    return F.lower(F.trim(col_(c)))


def yes_no_flag(c: str | Column) -> Column:
    """Yes/No form text to boolean: 'yes' true, 'no' false, anything else null."""
    v = norm_lower(c)
    return F.when(v == "yes", F.lit(True)).when(v == "no", F.lit(False))


def upper_first(c: str | Column) -> Column:
    """Upper-case the first character and keep the rest as written."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


_AROUND_FIRST_LETTER = (
    lambda w: F.regexp_extract(w, r"^\P{L}*", 0),
    lambda w: F.upper(F.regexp_extract(w, r"\p{L}", 0)),
    lambda w: F.regexp_extract(w, r"^\P{L}*\p{L}(.*)", 1),
)


def capitalise_words(c: str | Column) -> Column:
    """Upper-case the first letter of every space-separated word, keep the rest.

    Marks before the letter stay, so '(general)' becomes '(General)'.

    Unlike ``initcap`` this does not lower-case the other letters, so
    'Cutthroat Trout (Coastal)' keeps its capitals.
    """
    words = F.split(col_(c), " ")
    return F.array_join(
        F.transform(words, lambda w: F.concat(*[part(w) for part in _AROUND_FIRST_LETTER])),
        " ",
    )


def replace_terms(c: str | Column, rules: list[tuple[str, str]]) -> Column:
    """Apply literal (not regex) replacements in order."""
    out = col_(c)
    for search, repl in rules:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


# Name abbreviations spelled out in submitted stream and site names.
TRIBUTARY_RULES = [("Trib ", "Tributary ")]


def is_no_fish(species: str | Column) -> Column:
    """The 'No Fish Caught' sentinel row of an empty pass (any case, padded)."""
    return F.coalesce(norm_lower(species) == "no fish caught", F.lit(False))


def level_order(c: str | Column, levels: list[str], reverse: bool = False) -> Column:
    """Sort key for a custom category order: the 1-based position in
    ``levels`` (reversed when asked); values not listed sort after all
    listed ones, nulls last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col_(c))
    n = len(levels)
    key = F.when(pos == 0, F.lit(n + 1)).otherwise(F.lit(n + 1) - pos if reverse else pos)
    return key.cast("int")
