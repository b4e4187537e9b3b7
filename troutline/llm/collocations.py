"""Collocation mining: phrases whose words occur together more than by chance.

Phrases lie within a piece of text between punctuation marks. A phrase that
is frequent consists of frequent parts, so the texts are read once per phrase
length: each pass counts only phrases whose two shorter parts may be frequent,
by 64-bit keys, and a bitmap of bounded size tells the next pass which ones
were. The last pass counts the remaining phrases by their words. A bitmap that
fills up lets more phrases through to be counted, and never hides one.

The phrase counts are then kept in two sorted streams. In prefix order a
phrase follows its own beginnings, in suffix order (words reversed) its own
endings, so one scan along each stream gives the counts of both parts of every
cut and tells which phrases always occur within a longer one. A merge join of
the streams brings them together.

Null texts have no words, a null language is ``und``, repeated rows count as
often as they occur, an empty table gives no rows, and further columns are not
read. Long texts are handled in parts cut at punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, publish, table
from troutline.operators.ordered import fill_from_next
from troutline.operators.stage import stage

LONGEST = 5
# Most bits of a bitmap of possibly frequent phrases, 128 MB, and bits wanted for each phrase.
FILTER_BITS, BITS_EACH = 1 << 30, 32
CHUNK_BYTES = 1 << 20
# Phrases are first counted by these bits of their keys: more than a bitmap tells
# apart, and fewer bytes to shuffle. Phrases that share them are let through together.
_COUNTED = np.uint64((1 << 40) - 1)
BREAK = re.compile(rb"[.,;:!?\n-\r]")

# A byte's part in a word: 0 letter or other sign, 1 blank, 2 break between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Small letters, and blanks for all that parts words.
_SPELLED = np.where(_KIND == 0, _LOWER, 32).astype(np.uint8).tobytes()
_CODES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


@lru_cache(4)
def _power_table(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    return _power_table(base, (count - 1).bit_length())[:count]


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end at a break."""
    start = 0
    while len(text) - start > CHUNK_BYTES and (cut := BREAK.search(text, start + CHUNK_BYTES)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, list[str]]]:
    """Texts joined by line breaks, about ``CHUNK_BYTES`` at a time, with where each begins and its language."""
    texts, langs, size = [], [], 0

    def chunk():
        return b"\n".join(texts) + b"\n", np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]]), langs

    for batch in batches:
        for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
            for part in _parts(text or b""):
                texts.append(part)
                langs.append(lang)
                size += len(part)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    texts, langs, size = [], [], 0
    if texts:
        yield chunk()


class _Words:
    """Where the words of a chunk lie, with a key for each and the piece it is in."""

    def __init__(self, data: bytes, begins: np.ndarray, langs: list[str]):
        raw = np.frombuffer(data, np.uint8)
        kind = _KIND[raw]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
        keys = (sums[self.end] - sums[self.start]) * _powers(_BACK, len(raw))[self.start]
        self.piece = np.cumsum(kind == 2)[self.start]
        self.names = sorted(set(langs))
        of_text = np.array([self.names.index(x) for x in langs]) if len(self.names) > 1 else np.zeros(len(langs), int)
        self.lang = of_text[np.searchsorted(begins, self.start, "right") - 1]
        salts = np.array([sum(b * pow(31, i, 1 << 61) for i, b in enumerate(x.encode(), 1)) % (1 << 63) for x in self.names], np.uint64)
        self.keys = _mixed(keys + _mixed(salts)[self.lang])

    def phrases(self, passed, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``length, first word, key`` of all phrases up to ``longest`` words whose shorter parts ``passed``."""
        at, keys = np.arange(len(self.keys)), self.keys
        for length in range(1, longest + 1):
            yield length, at, keys
            if length == longest or not len(at):
                return
            good = passed(length, keys)
            at, keys = at[good], keys[good]
            # Two phrases that begin at neighbouring words of a piece make the next longer one.
            pair = np.flatnonzero(np.diff(at) == 1)
            pair = pair[self.piece[at[pair]] == self.piece[at[pair] + length]]
            keys = _mixed(keys[pair] * np.uint64(3) + keys[pair + 1] * np.uint64(0xC2B2AE3D27D4EB4F))
            at = at[pair]


def _open_filters(names: list[str]):
    maps = [np.memmap(SparkFiles.get(name), np.uint8, "r") for name in names]

    def passed(length: int, keys: np.ndarray) -> np.ndarray:
        bits = maps[length - 1]
        place = (keys % np.uint64(len(bits) * 8)).astype(np.int64)
        return ((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)

    return passed


def _frequent_keys(texts: DataFrame, length: int, filters: list[str], least: int) -> DataFrame:
    """Keys of the phrases of ``length`` words that occur ``least`` times or more."""

    def make(batches):
        passed = _open_filters(filters)
        for chunk in _chunks(batches):
            for size, _, keys in _Words(*chunk).phrases(passed, length):
                if size == length:
                    found, n = np.unique(keys & _COUNTED, return_counts=True)
                    yield [found.view(np.int64), n]

    counts = map_batches(texts, make, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def _publish_filter(keys: DataFrame, most_bits: int) -> str:
    """A bitmap of up to ``most_bits`` bits with the keys' places set, handed to all executors."""
    keys = stage(keys.select("key"), "phrase-keys")
    bits = min(most_bits, max(1 << 15, 1 << (BITS_EACH * keys.count()).bit_length()))
    # The place is the unsigned key modulo a power of two: its low bits.
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    blocks = keys.groupBy(F.shiftright(place, 15).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    data = bytearray(bits // 8)
    for row in blocks.toLocalIterator():
        data[row.block << 12 : (row.block + 1) << 12] = row.bits
    return publish(keys.sparkSession, bytes(data), "phrases")


def phrase_counts(texts: DataFrame, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, words, n`` of all phrases of up to five words found ``least`` times or more.

    ``texts`` has text and language. A row without words holds the number of
    all words of its language.
    """
    filters: list[str] = []
    for length in range(1, LONGEST):
        filters.append(_publish_filter(_frequent_keys(texts, length, filters, least), filter_bits))

    def make(batches):
        passed = _open_filters(filters)
        for data, begins, langs in _chunks(batches):
            words = _Words(data, begins, langs)
            totals = np.bincount(words.lang, minlength=len(words.names))
            yield [words.names, [""] * len(totals), totals]
            names, spelled = pa.array(words.names), pa.array(data.translate(_SPELLED).split(), pa.binary())
            for length, at, keys in words.phrases(passed, LONGEST):
                if length < LONGEST:
                    good = passed(length, keys)
                    at, keys = at[good], keys[good]
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                first = at[first]
                phrase = pc.binary_join_element_wise(*[spelled.take(pa.array(first + i)) for i in range(length)], b" ")
                yield [names.take(pa.array(words.lang[first])), phrase.cast(pa.string()), n]

    # One string for a phrase is shorter to shuffle than an array; no word holds a blank.
    rows = map_batches(texts, make, "lang string, phrase string, n bigint").where("n > 0")
    counts = rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    return counts.select("lang", F.filter(F.split("phrase", " "), lambda word: word != "").alias("words"), "n")


def _beginnings(counts: DataFrame, words: str, name: str) -> DataFrame:
    """Add ``name``: counts of a phrase's first 1, 2, ... words, by a scan in the order of ``words``."""
    shorter = {f"_{k}": F.when(F.size(words) == k, F.col("n")) for k in range(1, LONGEST)}
    scanned = fill_from_next(counts.withColumns(shorter), list(shorter), ["lang"], [F.desc(words)])
    return scanned.withColumn(name, F.array(*shorter)).drop(*shorter)


def collocations(df: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, by how much their parts attract each other.

    ``a`` is how often a phrase occurs. Cut in two, with parts found ``l`` and
    ``r`` times among ``n`` words, it scores floor(1000 a n / (l r)); its weakest
    cut counts. Phrases that occur only within one longer phrase are left out.
    """
    texts = df.select(F.col(text_col), F.coalesce(F.col(lang_col), F.lit("und")))
    counts = stage(phrase_counts(texts, least), "phrases").withColumn("back", F.reverse("words"))
    by_prefix = _beginnings(counts, "words", "lefts")
    by_suffix = _beginnings(counts.drop("words"), "back", "rights").drop("n")
    both = by_prefix.hint("merge").join(by_suffix, ["lang", "back"])
    size = F.size("words")
    totals = both.where(size == 0).select("lang", F.col("n").alias("total"))
    phrases = both.where(size >= 2)
    # A phrase is covered if one more word at either end leaves its count as it is.
    whole = F.array(
        F.when(F.get("lefts", size - 2) == F.col("n"), F.slice("words", F.lit(1), size - 1)),
        F.when(F.get("rights", size - 2) == F.col("n"), F.slice("words", F.lit(2), size - 1)),
    )
    covered = phrases.where(size >= 3).select("lang", F.explode(F.array_compact(whole)).alias("words"))
    kept = phrases.join(covered.hint("merge"), ["lang", "words"], "left_anti").join(F.broadcast(totals), "lang")
    cut = F.transform(
        F.sequence(F.lit(1), size - 1), lambda k: F.struct(F.get("lefts", k - 1).alias("l"), F.get("rights", size - k - 1).alias("r"), k.alias("k"))
    )
    cuts = kept.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n"), F.explode(cut).alias("cut"))
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(18, 0))) DIV (CAST(cut.l AS DECIMAL(18, 0)) * CAST(cut.r AS DECIMAL(18, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", F.col("cut.k").alias("k"), F.col("cut.l").alias("l"), F.col("cut.r").alias("r"))).alias("weakest")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))
