"""Documents packed into training windows of a fixed number of tokens.

Each task tokenises its documents and packs them online by the sum-of-squares
rule: a document goes to the fill level for which the sum, over all levels, of
the squared number of windows at that level ends up smallest. That keeps the
open windows spread over many levels, so most later documents find a window
that they fill exactly. Documents longer than a window fill whole windows
first. When a task ends, the few windows still open are filled from each
other by cutting documents, so at most one window per task is padded.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, table

SEQUENCE = 2048
END_ID = 1
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern knows it.
BLANK_RUN = re.compile(r"[^\S\x1c-\x1f]+")
LONG_RUN = 50_000
RANKS = "byte_bpe_50k.tiktoken"
# Control strings that the vocabulary names besides its ranks.
CONTROL = {"<|endoftext|>": 50256}

Piece = tuple  # (document id, start, token ids, tokens in the document)


@lru_cache(maxsize=2)
def tokenizer(folder: str, split: str = SPLIT) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, folder: str, control: dict[str, int] | None = None) -> list[int]:
    """Token ids of a whole text, with those of ``control`` for its control strings.

    The look-ahead in ``SPLIT`` takes stack for every blank and fails on runs
    near a million. Long runs are cut out where ``SPLIT`` cuts them, before the
    last blank if a word follows, and encoded without look-ahead.
    """
    for mark, token in (control or {}).items():
        if mark in text:
            parts = [encode(part, folder, control) for part in text.split(mark)]
            return parts[0] + [i for part in parts[1:] for i in (token, *part)]
    plain = tokenizer(folder).encode_ordinary
    if not any(text[i : i + LONG_RUN].isspace() for i in range(0, len(text) - LONG_RUN + 1, LONG_RUN)):
        return plain(text)
    ids, done = [], 0
    for run in BLANK_RUN.finditer(text):
        if run.end() - run.start() > LONG_RUN:
            end = run.end() - (run.end() < len(text))
            ids += plain(text[done : run.start()]) + tokenizer(folder, r"\s+").encode_ordinary(text[run.start() : end])
            done = end
    return ids + plain(text[done:])


class WindowPacker:
    """Open windows by fill level."""

    def __init__(self, size: int = SEQUENCE):
        self.size = size
        self.counts = np.zeros(size + 1)
        self.counts[size] = -0.5  # a filled window leaves the sum of squares
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window once it is full."""
        length, counts = len(piece[2]), self.counts
        if length == self.size:
            return [piece]
        levels = np.flatnonzero(counts[1 : self.size - length + 1] > 0) + 1
        best, level = 2 * counts[length] + 1, 0
        if len(levels):
            change = 2 * (counts[levels + length] - counts[levels]) + 2
            i = len(levels) - 1 - int(np.argmin(change[::-1]))
            if change[i] <= best:
                level = int(levels[i])
        window = [piece]
        if level:
            window = self.open[level].pop() + window
            counts[level] -= 1
        if level + length == self.size:
            return window
        counts[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """All open windows, the emptiest used up to fill the fullest."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        while len(left) > 1:
            room = self.size - sum(len(p[2]) for p in left[0])
            if not room:
                yield left.pop(0)
                continue
            doc, start, ids, total = left[-1].pop()
            left[0].append((doc, start, ids[:room], total))
            if len(ids) > room:
                left[-1].append((doc, start + room, ids[room:], total))
            if not left[-1]:
                left.pop()
        yield from left


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE,
    control: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece of a document: ``id_col, start, length, ids,
    doc_tokens, sequence_id, offset``.

    Every row's text is tokenised whole and closed with ``END_ID``; a null or
    empty text is that id alone, and repeated rows are packed as often as they
    occur. ``ids`` are the piece's tokens, ``start`` the document's tokens
    before it, ``offset`` its place in the sequence. Control strings in a text
    are ordinary text but for those in ``control``, which get its ids. Other columns are ignored. Tasks pack alone: nothing is
    shuffled, and a sequence id begins with the number of its partition.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packer, sequence = WindowPacker(size), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def add(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), ids, total, sequence, offset))
                offset += len(ids)
            sequence += 1

        for b in batches:
            for doc, text in zip(b["id"].to_pylist(), b["text"].to_pylist()):
                ids = np.array([*encode(text or "", tokenizer_dir, control), END_ID], np.int32)
                for start in range(0, len(ids), size):
                    if window := packer.place((doc, start, ids[start : start + size], len(ids))):
                        add(window)
            if rows:
                yield _columns(rows)
                rows = []
        for window in packer.close():
            add(window)
        if rows:
            yield _columns(rows)

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    return map_batches(source, run, schema)


def _columns(rows: list[tuple]) -> list:
    columns = [list(c) for c in zip(*rows)]
    offsets = np.cumsum([0, *columns[2]], dtype=np.int32)
    columns[3] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(columns[3])))
    return columns


def piece_checksums(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``ids`` replaced by ``ids_crc32``, the CRC-32 of the
    ids as little-endian unsigned 32-bit numbers."""
    kind = pieces.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in batches:
            at = b["ids"].offsets.to_numpy()
            data = b["ids"].values.to_numpy().astype("<u4")
            crcs = [zlib.crc32(data[s:e]) for s, e in zip(at, at[1:])]
            yield [b[id_col], b["start"], b["length"], crcs, b["doc_tokens"], b["sequence_id"], b["offset"]]

    schema = (
        f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return map_batches(pieces, run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with the tokenizer's own control ids, and a checksum per
    piece; the tokenizer's folder comes from the environment variable ``TOKENIZER_DIR``."""
    documents = table(spark, tables_dir, "documents")
    return piece_checksums(pack_documents(documents, os.environ["TOKENIZER_DIR"], control=CONTROL))
