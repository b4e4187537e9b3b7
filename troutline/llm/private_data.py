"""Personal data in texts.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits,
address schemes and words that announce an account or document number. At
each anchor a small parser expands to the boundaries of the value and checks
it (number ranges, digit counts, check digits). Values are found whole where
they stand alone; where a number runs into its neighbour, the parsers try the
digit groups one by one, so both are still reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, table
from troutline.llm.secret_scan import span_list

KINDS = ("email", "ip", "card", "phone", "account", "login")
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "national id", "licence no", "license no")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUP = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@[^\s/?#]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ACCOUNT = re.compile(r"(?:\x20?(?i:number|no|nr)\b\.?)?[\x20:#=]{1,3}([A-Z]{0,3}[0-9](?:[\x20-]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")

Span = tuple[int, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789"):
        automaton.add_word(mark, (mark if not mark.isdigit() else "0", len(mark)))
    for cue in ACCOUNT_CUES:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def lower_case(text: str) -> str:
    """The text in lower case with every character in its old place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(LOWER)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def cards_between(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cards made of whole digit groups inside a longer run of numbers."""
    groups = [(m.start(), m.end()) for m in GROUP.finditer(text, start, end)]
    i = 0
    while i < len(groups):
        digits = 0
        for j in range(i, len(groups)):
            digits += groups[j][1] - groups[j][0]
            if digits > 19:
                break
            if digits >= 13 and is_card(text[groups[i][0] : groups[j][1]]):
                yield groups[i][0], groups[j][1]
                i = j
                break
        i += 1


def phone_before(text: str, start: int, end: int) -> int | None:
    """End of the phone number that opens a longer run: the whole digit groups
    that fit into 15 digits, if they are 9 or more."""
    digits, stop = 0, None
    for m in GROUP.finditer(text, start, end):
        digits += len(m[0])
        if digits > 15:
            break
        if digits >= 9:
            stop = m.end()
            if digits >= 11:
                break
    return stop


def private_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(kind, start, end) of the plain values, and of those found besides."""
    plain: list[Span] = []
    more: list[Span] = []
    free = [0] * len(KINDS)  # where the next value of a kind may begin
    for last, (mark, size) in anchors().iter(lower_case(text)):
        at = last - size + 1
        if mark == "0":
            if at and "0" <= text[at - 1] <= "9":
                continue
            if at >= free[1] and (m := IP.match(text, at)):
                free[1] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    plain.append((1, at, m.end()))
            if at >= free[2] and (m := NUMBER.match(text, at)):
                free[2] = m.end()
                if is_card(m[0]):
                    plain.append((2, at, m.end()))
                elif m.end() - at > 13:
                    more += [(2, s, e) for s, e in cards_between(text, at, m.end())]
        elif mark == "@":
            start = at
            while start > free[0] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                free[0] = m.end()
                plain.append((0, start, m.end()))
        elif mark == "+":
            if at >= free[3] and (m := PHONE.match(text, at)):
                free[3] = m.end()
                digits = sum("0" <= c <= "9" for c in m[0])
                if 9 <= digits <= 15:
                    plain.append((3, at, m.end()))
                elif digits > 15 and (end := phone_before(text, at, m.end())):
                    more.append((3, at, end))
        elif mark == "://":
            if m := LOGIN.match(text, at):
                start = at
                while start and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                more.append((5, start, m.end()))
        elif (not at or not text[at - 1].isalnum()) and (m := ACCOUNT.match(text, last + 1)):
            if sum("0" <= c <= "9" for c in m[1]) >= 6 and m.start(1) >= free[4]:
                free[4] = m.end(1)
                more.append((4, m.start(1), m.end(1)))
    return sorted(plain), sorted(more)


def find_private_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans, joined``, one row per input row.

    ``spans`` (array of kind, start, end in characters) holds values that
    stand alone, ``joined`` those picked out of longer runs or announced by a
    cue word; both are ordered by kind, then start. A null or empty text has
    none. Other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    named = lambda found: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in batches:
            found = [private_spans(t or "") for t in b["text"].to_pylist()]
            yield [b["id"], [named(p) for p, _ in found], [named(m) for _, m in found]]

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, scan, f"`{id_col}` {kind}, spans {spans}, joined {spans}")


def mask(text: str) -> str:
    """The text with every value replaced by its kind, such as ``[EMAIL]``;
    values that overlap are replaced together."""
    plain, more = private_spans(text)
    out, done = [], 0
    spans = sorted((s, e, k) for k, s, e in plain + more)
    for i, (start, end, kind) in enumerate(spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_private_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with personal data masked in ``text_col``; null texts and
    all other columns stay as they are."""
    masked = F.pandas_udf(lambda texts: texts.map(mask, na_action="ignore"), "string")
    return documents.withColumn(text_col, masked(F.col(text_col)))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of the plain
    values, and all spans as text."""
    found = find_private_data(table(spark, tables_dir, "documents"))
    order = ", ".join(f"'{k}', {i}" for i, k in enumerate(KINDS))
    every = F.expr(
        f"transform(array_sort(transform(concat(spans, joined), s -> struct(map({order})[s.kind] as k, s.start as start, "
        "s.end as end, s.kind as kind))), s -> struct(s.kind as kind, s.start as start, s.end as end))"
    )
    return found.withColumn("every", every).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(span_list("spans"), 256).alias("base_sha256"),
        span_list("every").alias("spans"),
    )
