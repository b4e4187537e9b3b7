"""Language of texts, down to spans of mixed-language text.

Letters fall into scripts by code-point range, and a language is a candidate
for a word only if it was seen in that script. Every candidate scores a word
by the log-probabilities of its letter triples. The best sequence of labels,
with a fixed penalty for each switch, is the Viterbi path over the words; most
texts need no search, because no stretch of words gains as much from another
language as a switch costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, slices, table
from troutline.operators.rows import bounded_broadcast

UNKNOWN = "und"
FEATURES = 1 << 16
PENALTY = 40.0  # log-probability that a switch between languages costs
FOREIGN = -30.0  # score of a word for a language never seen in its script
# First code points of script blocks and the script each begins; 0 is any other.
SCRIPTS = {
    0x0000: 1, 0x0370: 2, 0x0400: 3, 0x0530: 4, 0x0590: 5, 0x0600: 6, 0x0700: 0, 0x0900: 7, 0x0980: 8, 0x0A00: 0,
    0x0B80: 9, 0x0C00: 0, 0x0E00: 10, 0x0E80: 0, 0x10A0: 11, 0x1100: 12, 0x1200: 13, 0x1380: 0, 0x1E00: 1, 0x1F00: 2,
    0x2000: 0, 0x2C60: 1, 0x2C80: 0, 0x3040: 14, 0x3100: 15, 0xAC00: 12, 0xD7B0: 0, 0xF900: 15, 0xFB00: 0, 0x20000: 15,
}
# Latin 1, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari, Bengali, Tamil, Thai,
# Georgian, Hangul, Ethiopic, Kana, Han 15.
N_SCRIPTS = 16


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class Words:
    """Words of several texts as runs of letters in one array of code points."""

    start: np.ndarray  # first letter, within all texts
    end: np.ndarray
    text: np.ndarray  # text each word belongs to
    origin: np.ndarray  # where each text begins
    features: np.ndarray  # one per letter
    first: np.ndarray  # first feature of each word
    script: np.ndarray


def scripts_of(codes: np.ndarray) -> np.ndarray:
    blocks = np.fromiter(SCRIPTS, np.int64)
    return np.fromiter(SCRIPTS.values(), np.int64)[np.searchsorted(blocks, codes, "right") - 1]


def split_words(texts: list[str | None]) -> Words:
    joined = [f" {t or ''} " for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32)
    chars = letters()[np.minimum(codes, 0x10FFFF)]
    is_letter = chars > 0
    edge = np.diff(is_letter.astype(np.int8))
    start, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    origin = np.cumsum([0, *map(len, joined)])[:-1]
    at = np.flatnonzero(is_letter)
    mixed = chars[at - 1] * np.uint32(0x9E3779B1) ^ chars[at] * np.uint32(0x85EBCA6B) ^ chars[at + 1] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    features = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    first = np.concatenate([[0], np.cumsum(end - start)])[:-1] if len(start) else start
    return Words(start, end, np.searchsorted(origin, start, "right") - 1, origin + 1, features, first, scripts_of(codes[start]))


@dataclass
class LanguageModel:
    languages: list[str]
    chance: np.ndarray  # language x feature: log-probability
    scripts: np.ndarray  # language x script: whether the language uses it

    def scores(self, words: Words) -> np.ndarray:
        """Word x language scores; letters of unknown scripts score alike."""
        out = np.zeros((len(words.start), len(self.languages)))
        for k in range(len(self.languages)):
            fits = self.scripts[k][words.script]
            if fits.any():
                out[:, k] = np.add.reduceat(self.chance[k][words.features], words.first)
            out[~fits, k] = FOREIGN * (words.end - words.start)[~fits]
        out[~self.scripts[:, words.script].any(axis=0)] = 0
        return out


def learn_languages(
    documents: DataFrame, per_language: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Letter-triple frequencies of every language in ``lang_col``.

    The classifier is fitted on about ``per_language`` labelled texts of each
    language, chosen by a hash of their id; rows without label or text are
    ignored. Triples are hashed to ``FEATURES`` values, which bounds the model.
    """
    labelled = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chance = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    sample = labelled.join(bounded_broadcast(sizes), "lang").where(chance < F.lit(float(per_language)) / F.col("n")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals: dict[str, np.ndarray] = {}
        for b in slices(batches, 64):
            langs, words = np.array(b["lang"].to_pylist()), split_words(b["text"].to_pylist())
            sizes = words.end - words.start
            for lang in set(langs):
                total = totals.setdefault(str(lang), np.zeros(FEATURES + N_SCRIPTS, np.int64))
                own = langs[words.text] == lang
                total[:FEATURES] += np.bincount(words.features[np.repeat(own, sizes)], minlength=FEATURES)
                total[FEATURES:] += np.bincount(words.script[own], sizes[own], minlength=N_SCRIPTS).astype(np.int64)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield [[lang] * len(used), used, total[used]]

    counts = map_batches(sample, count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    total = np.zeros((len(languages), FEATURES + N_SCRIPTS))
    total[found["lang"].map(languages.index).to_numpy(int), found["feature"].to_numpy(int)] = found["n"]
    smooth = total[:, :FEATURES] + 0.1
    scripts = total[:, FEATURES:]
    return LanguageModel(
        languages,
        np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32),
        scripts > 0.01 * scripts.sum(axis=1, keepdims=True),
    )


def label_words(scores: np.ndarray, text: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """Best language per word, each switch within a text costing ``penalty``."""
    count = np.bincount(text, minlength=n_texts)
    first = np.concatenate([[0], np.cumsum(count)])[:-1]
    sums = np.stack([np.bincount(text, scores[:, k], minlength=n_texts) for k in range(scores.shape[1])], 1)
    best = sums.argmax(axis=1)
    labels = best[text]
    # The largest gain of any stretch of words over the text's best language:
    # a running sum less its lowest value so far, kept apart between texts.
    gain = scores - np.take_along_axis(scores, labels[:, None], 1)
    apart = text * (2 * np.abs(gain).sum() + 1)
    rise = np.zeros(len(text))
    for k in range(scores.shape[1]):
        after = np.cumsum(gain[:, k]) - apart
        rise = np.maximum(rise, after - np.minimum.accumulate(after - gain[:, k]))
    mixed = np.flatnonzero(np.bincount(text, rise > penalty, minlength=n_texts))
    order = mixed[np.argsort(-count[mixed], kind="stable")]
    _viterbi(scores, first[order], count[order], penalty, labels)
    return labels


def _viterbi(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float, labels: np.ndarray) -> None:
    """Labels for several texts at once, longest text first."""
    if not len(first):
        return
    reached = np.zeros((len(first), scores.shape[1]))
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    active = np.searchsorted(-count, -np.arange(count[0]), "left")
    for t in range(count[0]):
        n = active[t]
        now = reached[:n]
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top][:, None] - penalty
        came[first[:n] + t] = np.where(now >= switch, own, top[:, None])
        reached[:n] = np.maximum(now, switch) + scores[first[:n] + t]
    state = reached.argmax(axis=1)
    for t in range(count[0] - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> tuple[list, list, list]:
    """Main language, its share of the letters, and language spans per text."""
    words, n = split_words(texts), len(texts)
    langs, shares, spans = [UNKNOWN] * n, [0.0] * n, [[] for _ in range(n)]
    if not len(words.start) or not model.languages:
        return langs, shares, spans
    labels = label_words(model.scores(words), words.text, n, penalty)
    width = len(model.languages)
    sizes = np.bincount(words.text * width + labels, words.end - words.start, n * width).reshape(n, width)
    for i in np.flatnonzero(sizes.sum(axis=1)):
        langs[i] = model.languages[sizes[i].argmax()]
        shares[i] = float(sizes[i].max() / sizes[i].sum())
    breaks = np.flatnonzero((np.diff(words.text) != 0) | (np.diff(labels) != 0)) + 1
    for s, e in zip([0, *breaks], [*breaks, len(labels)]):
        at = words.origin[words.text[s]]
        span = {"lang": model.languages[labels[s]], "start": words.start[s] - at, "end": words.end[e - 1] - at}
        spans[words.text[s]].append(span)
    return langs, shares, spans


def label_spans(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = PENALTY
) -> DataFrame:
    """``id_col, lang, score, spans``, one row per input row.

    ``spans`` (array of lang, start, end in characters) are the stretches of
    one language, ``lang`` is the one with most letters and ``score`` its
    share of the text's letters. A null text, a text without letters, or a
    model without languages gives ``und`` with score 0 and no spans. Other
    columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in slices(batches, 256):
            yield [b["id"], *label_texts(b["text"].to_pylist(), model, penalty)]

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(
        rows, run, f"`{id_col}` {kind}, lang string, score double, spans array<struct<lang: string, start: long, end: long>>"
    )


def likely_in_a_language(texts: list[str | None], model: LanguageModel, penalty: float) -> np.ndarray:
    """Whether the languages that the words are labelled with explain each text.

    They do not if its letters are likelier as triples drawn at random, by more
    than a switch of language costs. Words in scripts that their language does
    not use say nothing either way.
    """
    words, n = split_words(texts), len(texts)
    if not len(words.start) or not model.languages:
        return np.ones(n, bool)
    scores = model.scores(words)
    labels = label_words(scores, words.text, n, penalty)
    gain = scores[np.arange(len(labels)), labels] + np.log(FEATURES) * (words.end - words.start)
    return np.bincount(words.text, gain * model.scripts[labels, words.script], n) >= -penalty


def keep_known_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = PENALTY) -> DataFrame:
    """``documents`` without the rows whose text is in no language of the
    model: null texts, texts without letters, texts with most letters in
    scripts that none of its languages uses, and texts that are unlike all its
    languages once every word has the label that fits it best. A model without
    languages keeps every text with a letter. All columns stay as they are."""
    used = model.scripts.any(axis=0) if model.languages else np.ones(N_SCRIPTS, bool)

    def has_known_script(text: str | None) -> bool:
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        codes = codes[letters()[codes] > 0]
        return len(codes) > 0 and 2 * int(used[scripts_of(codes)].sum()) >= len(codes)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        kept = np.array([has_known_script(t) for t in texts], bool)
        for start in range(0, len(texts), 256):
            kept[start : start + 256] &= likely_in_a_language(texts.iloc[start : start + 256].tolist(), model, penalty)
        return pd.Series(kept)

    return documents.where(known(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """A quarter of all ids, kept apart to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters
    of them."""
    documents = table(spark, tables_dir, "documents")
    model = learn_languages(documents.where(~held_out("doc_id")))
    return label_spans(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )
