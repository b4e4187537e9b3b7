"""Credentials left in texts.

Three fixed patterns find assigned secrets, access keys and long hexadecimal
strings. Two character Markov models add what no pattern names: one is
learned from the values the patterns found, the other from all other long
identifiers of the same texts. A string that the first explains far better
than the second is reported as ``random``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_CUES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_-]{16,}")

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of the fixed patterns, by start, then kind."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(cue in lower for cue in ASSIGN_CUES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Long identifiers that touch none of the ``known`` spans."""
    for m in IDENTIFIER.finditer(text):
        if all(m.end() <= start or m.start() >= end for start, _, end in known):
            yield m.start(), m.end()


def pair_codes(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of neighbouring character pairs within strings, and each pair's string."""
    codes = np.frombuffer("\n".join(strings).encode("ascii"), np.uint8).astype(np.int64)
    pairs = codes[:-1] * 128 + codes[1:]
    inside = (codes[:-1] != 10) & (codes[1:] != 10)
    return pairs[inside], np.cumsum(codes == 10)[:-1][inside]


def learn_randomness(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio (random to ordinary) per character pair, 128 x 128.

    Counts the pairs of every text. Tasks add up their own counts first, and
    the sums have at most one row per label and character pair, whatever the
    size of the corpus. An empty corpus gives a table of zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros((2, 128 * 128), np.int64)
        for b in batches:
            samples: tuple[list[str], list[str]] = ([], [])
            for text in b["text"].to_pylist():
                if text:
                    known = pattern_spans(text)
                    samples[1].extend(re.split(r"[\x20:='\"]+", text[s:e].rstrip("="))[-1] for s, _, e in known)
                    samples[0].extend(text[s:e] for s, e in identifiers(text, known))
            for label in (0, 1):
                if samples[label]:
                    totals[label] += np.bincount(pair_codes(samples[label])[0], minlength=128 * 128)
        label, pair = np.nonzero(totals)
        yield [label, pair, totals[label, pair]]

    counts = map_batches(documents.select(F.col(text_col).alias("text")), count, "label int, pair int, n long")
    table = np.zeros((2, 128, 128))
    for r in counts.groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        table[r["label"], r["pair"] // 128, r["pair"] % 128] = r["n"]
    smooth = table + 0.5
    chance = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).astype(np.float32)


def find_secrets(
    documents: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = 20.0
) -> DataFrame:
    """``id_col`` and ``spans`` (array of kind, start, end in characters), one
    row per input row.

    Spans are ordered by start, then kind. ``min_ratio`` is the log-likelihood
    ratio above which an identifier of 16 or more characters counts as random.
    A null or empty text has no spans; other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    flat = ratios.ravel()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in batches:
            found, strings, places = [], [], []
            for row, text in enumerate(b["text"].to_pylist()):
                spans = pattern_spans(text) if text else []
                found.append(spans)
                for start, end in identifiers(text or "", spans):
                    strings.append(text[start:end])
                    places.append((row, start, end))
            if strings:
                pairs, owner = pair_codes(strings)
                scores = np.bincount(owner, flat[pairs], minlength=len(strings))
                for k in np.flatnonzero(scores >= min_ratio):
                    row, start, end = places[k]
                    found[row] = [*found[row], (start, 3, end)]
            yield [b["id"], [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(f)] for f in found]]

    return map_batches(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        scan,
        f"`{id_col}` {kind}, spans array<struct<kind: string, start: long, end: long>>",
    )


def span_list(spans: str) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of the pattern spans,
    and all spans as text."""
    documents = table(spark, tables_dir, "documents")
    found = find_secrets(documents, learn_randomness(documents))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_list("filter(spans, s -> s.kind <> 'random')"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
    )
