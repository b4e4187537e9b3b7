"""Allow and block lists for web addresses.

A rule is a host followed by a path start, such as ``example.net/en/``. It
fits that host and its subdomains where the address's path starts with the
rule's. The list is stored as a sorted array of 64-bit digests beside the
full rule strings. Tasks memory-map that file, look up the digests of every
host suffix and path start of an address by binary search, and compare the
stored string, so a digest collision never decides a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from troutline.llm.common import bounded_slices, map_batches, publish, table

VERDICTS = ("allow", "block")
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    tail = rest[end:]
    stop = min((i for i in map(tail.find, "?#") if i >= 0), default=len(tail))
    return rest[:end].translate(LOWER), tail[:stop]


def build_index(rules: list[tuple[str, str]]) -> bytes:
    """The digest file: counts, distinct path lengths, sorted digests,
    verdicts, string offsets, strings. Of two verdicts for one rule, block
    wins."""
    verdicts: dict[bytes, int] = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        key = (host.translate(LOWER) + slash + path).encode()
        verdicts[key] = max(verdicts.get(key, 0), VERDICTS.index(verdict))
    keys = sorted(verdicts, key=xxhash.xxh64_intdigest)
    lengths = sorted({len(k.decode().partition("/")[2]) + (b"/" in k) for k in keys})
    parts = [
        np.array([len(keys), len(lengths)], np.int64),
        np.array(lengths, np.int64),
        np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64),
        np.array([verdicts[k] for k in keys], np.int64),
        np.cumsum([0, *map(len, keys)], dtype=np.int64),
    ]
    return b"".join(p.tobytes() for p in parts) + b"".join(keys)


class DigestIndex:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, m = raw[:16].view(np.int64)
        at = 16
        self.lengths = raw[at : at + 8 * m].view(np.int64).tolist()
        at += 8 * m
        self.digests = raw[at : at + 8 * n].view(np.uint64)
        self.verdicts = raw[at + 8 * n : at + 16 * n].view(np.int64)
        self.offsets = raw[at + 16 * n : at + 24 * n + 8].view(np.int64)
        self.strings = raw[at + 24 * n + 8 :]

    def find(self, candidates: list[bytes]) -> Iterator[tuple[int, int]]:
        """(candidate position, verdict) for every candidate that is a rule."""
        if not candidates or not len(self.digests):
            return
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        places = np.searchsorted(self.digests, wanted)
        near = self.digests[np.minimum(places, len(self.digests) - 1)]
        for i in np.flatnonzero(near == wanted):
            k = int(places[i])
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.strings[self.offsets[k] : self.offsets[k + 1]].tobytes() == candidates[i]:
                    yield int(i), int(self.verdicts[k])
                    break
                k += 1


def candidates(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every rule string that could fit an address."""
    starts = [path[:n] for n in lengths if n <= len(path)]
    while host:
        for start in starts:
            yield host + start
        host = host.partition(".")[2]


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    max_bytes: int = 128 << 20,
) -> DataFrame:
    """Verdict per address: ``id_col, host, path, rule, verdict``, one row per
    input row, repeated rows included.

    ``rules`` has ``rule`` and ``verdict`` (allow or block); null or empty
    rules are ignored. The longest fitting rule decides, of equally long ones
    the one with the longer host; without one the verdict is ``default`` and
    ``rule`` is null. A null address, or one without ``://``, has an empty
    host and path and fits no rule. Other columns are ignored. A rule list
    beyond ``max_bytes`` is searched in slices, one pass over the addresses
    each, with the best rule so far carried along.
    """
    known = rules.where("rule <> '' and verdict is not null").select("rule", "verdict")
    out = pages.selectExpr(
        f"`{id_col}` as id", f"`{url_col}` as url", "cast(null as string) as rule", "cast(null as string) as verdict"
    )
    id_type = out.schema["id"].dataType.simpleString()
    for rows, _ in bounded_slices(known, "length(rule) + 24", "rule", max_bytes):
        name = publish(pages.sparkSession, build_index([tuple(r) for r in rows]), "urls")
        out = map_batches(out, _judge(name), f"id {id_type}, url string, rule string, verdict string")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in batches:
            parts = [split_url(u) for u in b["url"].to_pylist()]
            verdicts = [v or default for v in b["verdict"].to_pylist()]
            yield [b["id"], [h for h, _ in parts], [p for _, p in parts], b["rule"], verdicts]

    return map_batches(out, split, f"`{id_col}` {id_type}, host string, path string, rule string, verdict string")


def _judge(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        index = DigestIndex(SparkFiles.get(name))
        for b in batches:
            tried, owner = [], []
            for i, url in enumerate(b["url"].to_pylist()):
                for c in candidates(*split_url(url), index.lengths):
                    tried.append(c.encode())
                    owner.append(i)
            best, verdicts = b["rule"].to_pylist(), b["verdict"].to_pylist()
            rank = lambda rule: (len(rule), len(rule.partition("/")[0]))
            for k, verdict in index.find(tried):
                i, rule = owner[k], tried[k].decode()
                if best[i] is None or rank(rule) > rank(best[i]):
                    best[i], verdicts[i] = rule, VERDICTS[verdict]
            yield [b["id"], b["url"], best, verdicts]

    return run


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address judged by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)
