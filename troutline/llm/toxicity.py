"""Toxicity scores that see through disguised spelling.

Writers hide insults by swapping letters for digits and signs, by spacing
letters out and by repeating them. Each run of signs that may be such a disguise
becomes a lattice of the letters it could stand for, and Viterbi decoding
picks the likeliest spelling under a character model of the corpus. The text
is then scored by its words, restored ones included.

The character model counts letter triples of all texts. The toxic vocabulary,
whole words and word beginnings, is learned from a bounded sample of labelled
texts: each is weighed by how much better "toxic texts use it" explains its
occurrences than chance does, against the number of words as long and as
frequent that chance could have picked. A text scores as high as its worst word.

Null and empty texts have no words and score near 0; repeated rows are scored
alike, each with its row; texts of any length are read whole; without labels
everything scores near 0; an empty table gives no rows. Further columns are
not read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, table
from troutline.operators.stage import stage

# Letters that a sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Costs of the channel, in nats: a swapped letter, a repeated one, a gap between
# spaced-out letters that parts words, a sign that is no letter.
SWAPPED, REPEATED, PARTED, PLAIN_SIGN = 1.0, 1.0, 4.0, 8.0

_SIGNS = re.escape("".join(STANDS_FOR))
_LETTER = r"[^\W\d_]"
_GAPS = " .*_-"
_GAP = f"[{re.escape(_GAPS)}]"
WORD = re.compile(rf"{_LETTER}+")
# A sign beside a letter, or a letter three times.
_DISGUISE = re.compile(rf"[{_SIGNS}]{_LETTER}|{_LETTER}[{_SIGNS.replace('!', '')}]|({_LETTER})\1\1")
_SPACED_OUT = re.compile(rf"(?<!\S)(?:[{_SIGNS}]|{_LETTER})(?:{_GAP}(?:[{_SIGNS}]|{_LETTER})){{3,}}(?!\w)")
_SPACE = re.compile(r"\s")

# Letters fall into 64 classes; class 0 is everything between words.
_CLASSES = 64
PREFIXES = (4, 5, 6)
# How sure a toxic word makes a text toxic, the toxic texts that must use it,
# and the least log odds worth keeping.
PRECISION, LEAST_TEXTS, WEAKEST = 0.97, 3, -6.0


def _letter_class(letter: str) -> int:
    code = ord(letter)
    if 97 <= code <= 122:
        return code - 96
    return 27 + code % (_CLASSES - 27) if letter.isalpha() else 0


@lru_cache(1)
def _class_table() -> np.ndarray:
    return np.array([_letter_class(chr(c)) for c in range(0x110000)], np.int64)


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of each letter class after two others, from all ``texts``."""

    def make(batches):
        for batch in batches:
            text = " ".join(t or "" for t in batch.column(0).to_pylist()).lower()
            c = _class_table()[np.frombuffer(f"  {text} ".encode("utf-32-le", "replace"), np.uint32)]
            before, last, now = np.where(c[1:-1] == 0, 0, c[:-2]), c[1:-1], c[2:]
            triples = ((before * _CLASSES + last) * _CLASSES + now)[(last > 0) | (now > 0)]
            n = np.bincount(triples, minlength=_CLASSES**3)
            found = np.flatnonzero(n)
            yield [found, n[found]]

    counts = np.zeros(_CLASSES**3)
    for r in map_batches(texts, make, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[r.triple] = r.n
    counts = counts.reshape((_CLASSES,) * 3)
    # Rare contexts lean on the shorter one.
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + _CLASSES)
    pairs = counts.sum(0)
    double = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    return np.log((counts + 5 * double) / (counts.sum(2, keepdims=True) + 5))


def decode(signs: str, model: np.ndarray) -> str:
    """The likeliest words behind a run of lower-case ``signs``."""
    spaced = bool(_SPACED_OUT.fullmatch(signs))
    paths = {(0, 0, ""): (0.0, None)}  # last two classes and letter: cost, letters so far
    for sign in f"{signs} ":
        options = [(c, SWAPPED) for c in STANDS_FOR.get(sign, "")]
        if sign.isalpha():
            options.append((sign, 0.0))
        elif spaced and sign in _GAPS:
            options += [("", 0.0), (" ", PARTED)]
        else:
            options.append((" ", PLAIN_SIGN if options else 0.0))
        best: dict = {}
        for (before, last, letter), (cost, letters) in paths.items():
            for option, price in [*options, *([("", REPEATED)] if sign == letter else [])]:
                if option == "" or (option == " " and last == 0):
                    state, total, grown = (before, last, letter), cost + price, letters
                else:
                    c = _letter_class(option)
                    total = cost + price - model[before, last, c]
                    state, grown = (last if c else 0, c, option), (letters, option)
                if state not in best or total < best[state][0]:
                    best[state] = (total, grown)
        paths = best
    letters, out = min((p for state, p in paths.items()), key=lambda p: p[0])[1], []
    while letters:
        letters, letter = letters
        out.append(letter)
    return "".join(reversed(out)).strip()


def text_words(text: str, restore) -> set[str]:
    """Lower-case words of a text, with those that ``restore`` finds behind disguised ones."""
    text = text.lower()
    words = set(WORD.findall(text))
    end = 0
    for hit in _DISGUISE.finditer(text):
        if hit.start() < end:
            continue
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, hit.end())
        end = space.start() if space else len(text)
        words.update(restore(text[start:end]).split())
    for hit in _SPACED_OUT.finditer(text):
        if any(c.isalpha() for c in hit[0]):
            words.update(restore(hit[0]).split())
    return words


def _restorer(model: np.ndarray):
    return lru_cache(1 << 14)(lambda signs: decode(signs, model))


def _stems(word: str) -> list[str]:
    return [word[:k] for k in PREFIXES if k <= len(word)]


def without_copies(texts: DataFrame, hashes: int = 16, words: int = 4) -> DataFrame:
    """``id, text, ...`` rows of which no two share much of their wording.

    A row goes if one of its smallest shingle hashes is also that of a row with
    a smaller id. Otherwise every chance word of a text copied often would look
    like a mark of that text's label.
    """
    factors = np.random.default_rng(3).integers(1, 2**63, hashes, np.uint64) | np.uint64(1)

    def make(batches):
        for batch in batches:
            ids, places, least = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = WORD.findall(text.lower())
                shingles = {" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}
                keys = np.array([zlib.crc32(x.encode()) + 1 for x in shingles], np.uint64)
                ids += [row] * hashes
                places += range(hashes)
                least += [int((keys * f >> np.uint64(1)).min()) for f in factors]
            yield [ids, places, least]

    id_type = texts.schema["id"].dataType.simpleString()
    least = map_batches(texts.select("id", "text"), make, f"id {id_type}, place int, least bigint")
    first = least.groupBy("place", "least").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids"))
    copies = first.select("first", F.explode("ids").alias("id")).where(F.col("id") > F.col("first")).select("id").distinct()
    return texts.join(F.broadcast(copies), "id", "left_anti")


def _telling_marks(labelled: DataFrame, model: np.ndarray, marks) -> dict[str, float]:
    """Log odds that a mark is toxic, over ``marks`` of each word of the labelled texts."""

    def make(batches):
        restore, seen = _restorer(model), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update({mark for word in text_words(text, restore) for mark in marks(word)} | {""})
        found = list(seen[0].keys() | seen[1].keys())
        yield [found, [seen[1][m] for m in found], [seen[0][m] for m in found]]

    counts = map_batches(labelled, make, "mark string, toxic bigint, clean bigint").groupBy("mark")
    counts = stage(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "marks")
    texts = counts.where("mark = ''").first()
    if not texts or not texts.toxic:
        return {}
    share = texts.toxic / (texts.toxic + texts.clean + 1)
    gain, loss = math.log(PRECISION / share), math.log((1 - PRECISION) / (1 - share))
    # A mark competes with all that are as long and at least as frequent.
    counts = counts.withColumns({"uses": F.col("toxic") + F.col("clean"), "size": F.length("mark")})
    by_uses = counts.groupBy("size", "uses").agg(F.count(F.lit(1)).alias("marks"))
    falling = Window.partitionBy("size").orderBy(F.desc("uses"))
    rivals = by_uses.select("size", "uses", F.sum("marks").over(falling).alias("rivals"))
    odds = F.col("toxic") * gain + F.col("clean") * loss - F.ln("rivals")
    found = counts.where((F.col("mark") != "") & (F.col("toxic") >= LEAST_TEXTS)).join(F.broadcast(rivals), ["size", "uses"]).select("mark", odds.alias("odds"))
    return {r.mark: r.odds for r in found.where(F.col("odds") > WEAKEST).collect()}


def toxic_vocabulary(labelled: DataFrame, model: np.ndarray) -> tuple[dict[str, float], dict[str, float]]:
    """Toxic words, and beginnings shared by further ones, each with its log odds.

    ``labelled`` has text and label. A beginning has to prove itself by other
    words than those known to be toxic.
    """
    words = _telling_marks(labelled, model, lambda word: [word])
    stems = _telling_marks(labelled, model, lambda word: [] if words.get(word, 0) > 0 else _stems(word))
    return words, stems


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of each row of ``docs``.

    ``labels`` (doc_id, toxic) are learned from outside the held-out fifth, from
    ``sample_rows`` texts chosen by a hash of their id; near copies count once.
    """
    model = letter_model(docs.select("text"))
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows).dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("text").isNotNull())
    texts = stage(texts.join(F.broadcast(sample.withColumnRenamed("doc_id", "id")), "id"), "labelled")
    words, stems = toxic_vocabulary(without_copies(texts).select("text", "toxic"), model)

    def make(batches):
        restore = _restorer(model)
        worst = lru_cache(1 << 18)(lambda word: max([words.get(word, -20.0), *[stems.get(s, -20.0) for s in _stems(word)]]))
        for batch in batches:
            scores = np.array([max(map(worst, text_words(t or "", restore)), default=-20.0) for t in batch.column(1).to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(scores, -20, 20)))
            yield [batch.column(0), scores, (scores >= 0.5).astype(np.int32)]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = map_batches(docs.select("doc_id", "text"), make, f"doc_id {id_type}, score double, predicted int")
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
