"""The corpus pipeline from documents to packed tokens."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_whole_pipeline(spark, tmp_path):
    # Made up: prose of invented words, one copy, a benchmark passage, an address, another script.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(500)]
    prose = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [*prose, prose[7], f"{prose[8]} more", f"{prose[0][:200]} {passage}", f"write to jo.doe@example.org {prose[1][::-1]}", "Это совсем другой язык и другое письмо", None, "12 34"]
    rows = [(i, t, "en" if i < 40 else None, "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start))
    assert {r.doc_id for r in pieces} == {*range(40), 43}
    tokens = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = {i: tokens.decode([t for r in pieces if r.doc_id == i for t in r.ids][:-1]) for i in (5, 43)}
    assert found[5] == prose[5] and "jo.doe" not in found[43] and found[43].endswith(prose[1][::-1])
