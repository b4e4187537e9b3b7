"""Benchmark passages inside training documents.

Every window of ten consecutive words of a benchmark item is searched for in
all documents by the Wu-Manber method, with words as symbols: a shift table
over pairs of words tells how far the search may jump, the last pair and the
first word of a window select the few windows that can end here, and a direct
comparison confirms them. Ordinary text is skipped about nine words at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import bounded_slices, map_batches, publish, table

WINDOW = 10
MIX = np.uint64(31)  # joins the hashes of neighbouring words
# Letters A-Z lower-cased, digits and non-ASCII bytes kept, all else blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for the windows of one length.

    Everything is kept in flat arrays: about ten bytes per byte of the items,
    whatever their words. Words are told apart by their 64-bit hashes while the
    tables are built; an occurrence is confirmed on the words themselves. A
    clash in the shift table only makes a jump shorter.
    """

    def __init__(self, length: int, items: list[tuple[str, str]]):
        self.length, self.block = length, min(2, length)
        self.names = [item for item, _ in items]
        far = length - self.block + 1
        lines, codes, sizes = [], [], []
        for _, text in items:
            words = words_of(text)
            lines.append(b" ".join(words))
            codes.append(np.fromiter(map(hash, words), np.int64, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int32, len(words)))
        self.text = b" ".join(lines)
        owner = np.repeat(np.arange(len(items), dtype=np.int32), [len(c) for c in codes])
        word, size = np.concatenate(codes).view(np.uint64), np.concatenate(sizes)
        begin = np.cumsum(size + 1, dtype=np.int64) - size - 1
        start = np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1 :])

        blocks = word[:-1] * MIX + word[1:] if self.block == 2 else word
        self.mask = (1 << int(4 * len(word)).bit_length()) - 1
        shift = np.full(self.mask + 1, far, np.uint8)
        for left in range(far - 1, -1, -1):  # the smallest shift is written last
            shift[blocks[start + far - 1 - left] & np.uint64(self.mask)] = left
        self.shift = shift.tobytes()

        key, whole = blocks[start + far - 1] * MIX + word[start], word[start]
        for j in range(1, length):
            whole = whole * MIX + word[start + j]
        order = np.lexsort((whole, key))
        start, key = start[order], key[order]
        new = np.ones(len(start), bool)
        new[1:] = np.any([word[start[1:] + j] != word[start[:-1] + j] for j in range(length)], axis=0)
        first = np.flatnonzero(new)
        self.keys = memoryview(key[first])
        self.begin, self.end = begin[start[first]], (begin + size)[start[first] + length - 1]
        self.owners, self.first = owner[start], np.append(first, len(start))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every window that occurs."""
        end, size, pair, shift, mask = self.length, self.length, self.block == 2, self.shift, self.mask
        mix = int(MIX)
        while end <= len(words):
            last = hash(words[end - 1])
            if pair:
                last += hash(words[end - 2]) * mix
            jump = shift[last & mask]
            if jump:
                end += jump
                continue
            key = (last * mix + hash(words[end - size])) & 0xFFFFFFFFFFFFFFFF
            i = bisect_left(self.keys, key)
            while i < len(self.keys) and self.keys[i] == key:
                if self.text[self.begin[i] : self.end[i]] == b" ".join(words[end - size : end]):
                    yield end - size, {self.names[o] for o in self.owners[self.first[i] : self.first[i + 1]]}
                i += 1
            end += 1


def build_searches(items: list[tuple[str, str]]) -> list[WindowSearch]:
    """Searches over all windows of the items, one per window length; an item
    of fewer words than a window is one shorter window."""
    by_length: dict[int, list[tuple[str, str]]] = {}
    for item, text in items:
        size = min(WINDOW, len(words_of(text)))
        if size:
            by_length.setdefault(size, []).append((item, text))
    return [WindowSearch(n, part) for n, part in sorted(by_length.items())]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def publish_items(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[str, bool]]:
    """Files with the items' ids and texts, and whether more follow."""
    known = benchmark.selectExpr("coalesce(cast(item_id as string), '') as item", "text").where("text is not null")
    for rows, more in bounded_slices(known, "octet_length(text)", "text", max_bytes):
        yield publish(benchmark.sparkSession, json.dumps([tuple(r) for r in rows]).encode(), "benchmark"), more


@lru_cache(maxsize=1)
def load_searches(name: str) -> list[WindowSearch]:
    with open(SparkFiles.get(name), "rb") as f:
        return build_searches(json.load(f))


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = 32 << 20
) -> DataFrame:
    """``id_col, n_words, hits, items``, one row per input row.

    ``hits`` are merged word ranges (start, end exclusive) covered by any
    window, ``items`` the sorted ids, as text, of the items they come from.
    Null and empty texts have no words; items without words match nothing, a
    null item id is written as an empty string. Other columns are ignored. A
    benchmark beyond ``max_bytes`` is searched in slices, one pass over the
    documents each.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    hits = "array<struct<start: long, end: long>>"
    out = documents.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {hits})").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for name, more in publish_items(benchmark, max_bytes):
        out = map_batches(out, _search(name, more), f"id {kind}, text string, n_words long, hits {hits}, items array<string>")
    return out.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def _search(name: str, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        searches = load_searches(name)
        for b in batches:
            counts, all_hits, all_items = [], [], []
            for text, hits, items in zip(b["text"].to_pylist(), b["hits"].to_pylist(), b["items"].to_pylist()):
                words = words_of(text)
                spans, found = [(h["start"], h["end"]) for h in hits], set(items)
                for search in searches:
                    for start, names in search.find(words):
                        spans.append((start, start + search.length))
                        found |= names
                counts.append(len(words))
                all_hits.append([{"start": s, "end": e} for s, e in merge(spans)])
                all_items.append(sorted(found))
            yield [b["id"], b["text"] if keep_text else [None] * len(counts), counts, all_hits, all_items]

    return run


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", max_bytes: int = 32 << 20
) -> DataFrame:
    """``documents`` without the rows whose text contains a benchmark window;
    null texts and all columns stay as they are."""
    for name, _ in publish_items(benchmark, max_bytes):
        documents = documents.where(_clean(name)(F.col(text_col)))
    return documents


def _clean(name: str):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        searches = load_searches(name)
        found = (any(next(s.find(words), None) for s in searches) for words in map(words_of, texts))
        return pd.Series([not f for f in found], dtype=bool)

    return clean


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.end - h.start)")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
