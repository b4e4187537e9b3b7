"""Collocations against plain counting, on documents and on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.conftest import data_dir
from troutline.llm import collocations as C

SCHEMA = "lang string, text string, source string, n bigint"


def plain(rows, least, top):
    """``lang, rank, phrase, a, l, r, n, score`` by counting every phrase of every text."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        parts = {words[i:j] for i in range(len(words)) for j in range(i + 1, len(words) + 1)} - {words}
        covered |= {(lang, p) for p in parts if a >= counts[lang, p]}
    out = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, i, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in out.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def found(df, **options):
    return {tuple(r) for r in C.collocations(df, **options).collect()}


@pytest.mark.parametrize("least,top", [(100, 2000), (6, 300)])
def test_documents(spark, least, top):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    want = plain(rows, least, top)
    assert want and found(docs, least=least, top=top) == want


def test_odd_texts(spark, monkeypatch):
    # Made up: repeated rows, nulls, punctuation only, tabs, other scripts, ties, a text cut into many parts.
    rows = [("en", "New  York\tcity, new york CITY! À la À la"), ("en", None), (None, "a b a b a b"), ("de", ""), ("de", " \t"), ("de", ".,;")]
    rows += [("en", "New york city")] * 3 + [("ja", "東京 タワー 東京 タワー。 東京 タワー")] * 2 + [("en", "one two three four five six. " * 300)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    want = plain(rows, 2, 50)
    assert found(df, least=2, top=50) == want
    monkeypatch.setattr(C, "CHUNK_BYTES", 64)
    parts = list(C._parts(rows[-1][1].encode()))
    assert len(parts) > 50 and b"".join(parts) == rows[-1][1].encode()


def test_full_bitmaps_hide_nothing(spark):
    rows = [("en", " ".join(f"w{i % k}" for i in range(400))) for k in (2, 3, 5, 7, 30)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    small = C.phrase_counts(df.select("text", "lang"), 20, filter_bits=1 << 15).collect()
    exact = C.phrase_counts(df.select("text", "lang"), 20).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, exact)) and len(exact) > 20


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == set()


def test_short_rows_are_shuffled(spark):
    texts = spark.createDataFrame([("one two. Two one two", "en")], "text string, lang string")
    assert C._frequent_keys(texts, 1, [], 1).where("key NOT BETWEEN 0 AND (1L << 40) - 1").isEmpty()
    plan = C.phrase_counts(texts, 1)._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(lang#\d+, phrase#\d+", plan)


def test_rare_broken_words(spark):
    # Made up: bytes that are no UTF-8, in a word that is too rare to be written out.
    df = spark.createDataFrame([(b"a b a b x\xff\xfe y",), (b"A b",)], "raw binary").selectExpr("cast(raw AS string) AS text", "'en' AS lang")
    assert found(df, least=2) == {("en", 1, "a b", 3, 3, 3, 8, 2666)}
