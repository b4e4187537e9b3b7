"""Text operators against plain recomputations over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from troutline.llm import chat_format
from troutline.llm import near_duplicates as near
from troutline.llm.chat_format import chat_digests, format_chats, read_chat, unescape
from troutline.llm.decontaminate import build_searches, drop_contaminated, find_benchmark_passages
from troutline.llm.language_id import UNKNOWN, keep_known_languages, label_spans, label_texts, learn_languages
from troutline.llm.packing import CONTROL, WindowPacker, encode, pack_documents
from troutline.llm.private_data import find_private_data, mask, mask_private_data
from troutline.llm.quality import judge_quality
from troutline.llm.secret_scan import find_secrets, learn_randomness
from troutline.llm.sharding import shard_rows
from troutline.llm.url_filter import judge_urls, split_url

DOCS = "doc_id long, text string, lang string, source string"
# Columns named like the operators' own, which must not get in the way.
CLASH = ("id", "spans", "n", "hits", "token", "rule", "size")


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def docs(spark, texts: list, langs: list | None = None):
    rows = [(i, t, langs[i] if langs else "en", f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name in CLASH:
        df = df.selectExpr("*", f"'x' as {name}")
    return df


ODD = [None, "", " \n\t", "a", "a b c", "ünïcödé ß 漢字", "x " * 3000]


def test_urls(spark):
    urls = [
        "http://A.Example.NET/en/1?q", "https://example.net/de/2", "http://x.org/fr/3", "ftp://net", "http://net/", "http://notnet/x",
        "no scheme", None, "", "http://example.net/en", "http://u.example.com/de/#a",
    ]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("net/", "allow"), (None, "block")]

    def expected(url):
        host, path = split_url(url)
        fits = [
            r for r, v in rules if r and path.startswith("/" + r.partition("/")[2])
            and ("." + host).endswith("." + r.partition("/")[0])
        ]
        return max(fits, key=len, default=None)

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "rule string, verdict string")
    for max_bytes in (1 << 20, 40):  # in one piece, and in slices
        got = {r.page_id: r for r in judge_urls(pages, table, max_bytes=max_bytes).collect()}
        assert [got[i].rule for i in range(len(urls))] == [expected(u) for u in urls]
        assert got[1].verdict == "block" and got[0].verdict == "allow" and got[0].host == "a.example.net"
        assert (got[7].host, got[7].path, got[7].verdict) == ("", "", "allow")
    assert judge_urls(pages.limit(0), table).count() == 0


def test_chat_round_trip(spark):
    # Made up: texts that imitate the template or its escapes.
    said = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|x", "<\\\\|", "<", "", None, "ünï<|", "a<"]
    rows = [(c, t, ("user", "assistant", "odd\nrole\\n<|")[t % 3], said[(c + t) % len(said)]) for c in range(4) for t in range(9)]
    rows += [(None, 0, "user", "x"), (1, None, None, "first"), (2, 3, "user", "again"), (2, 3, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    by_id = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_id[c].append((role or "", text or ""))
    for max_bytes in (1 << 20, 10):  # whole conversations, and parts
        chats = format_chats(turns, max_bytes=max_bytes)
        read = defaultdict(list)
        for r in sorted(chats.collect(), key=lambda r: r.part):
            read[r.conv_id] += list(read_chat(r.formatted))
            loss = [unescape(r.formatted[s.start : s.end]) for s in r.loss]
            assert loss == [text for role, text in read_chat(r.formatted) if role == "assistant"]
        assert read == by_id
        for r in chat_digests(chats).collect():
            plain = "".join(f"{role}\n{text}\n" for role, text in by_id[r.conv_id])
            trained = "".join(text for role, text in by_id[r.conv_id] if role == "assistant")
            assert r.turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
            assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat_digests(format_chats(turns.limit(0))).count() == 0


def test_chats_are_copied_alike_in_any_stretch(monkeypatch):
    # Made up: chat turns, some of them empty.
    roles, said = ["user", "assistant", "user", "assistant", "user"], pa.array(["héllo", "", "<|x", "y" * 50, ""])
    whole = chat_format.assemble(roles, said, np.array([0, 2]))
    for size in (1, 7, 64):
        monkeypatch.setattr(chat_format, "COPY_BYTES", size)
        assert chat_format.assemble(roles, said, np.array([0, 2])) == whole
    assert list(read_chat(whole[0][1].as_py())) == list(zip(roles, said.to_pylist()))[2:]


def test_secrets(spark):
    rng = random.Random(1)
    # Made up: random strings in the shape of credentials.
    secret = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=n))
    texts = [f"{words(rng, 30)} password={secret(40)} {words(rng, 5)}{'b' * 3}_{words(rng, 3).replace(' ', '_')}_name" for _ in range(600)]
    bare = secret(40)
    texts += [f"word {bare} word", "Token : 'abc' secret=\"longer1\" API_KEY=x", "AKIA" + "A" * 15, "AKIA" + "A" * 16, "f" * 23 + " " + "f" * 24, *ODD]
    table = docs(spark, texts)
    model = learn_randomness(table.where("doc_id < 600"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(table, model).collect()}
    assert found[600] == [("random", 5, 45)]
    assert found[601] == [("assign", 14, 29)]
    assert found[602] == [] and found[603][0] == ("access", 0, 20)
    assert [s for s in found[604] if s[0] != "random"] == [("hex", 24, 48)]
    assert not any(k == "random" for i in range(600) for k, s, e in found[i] if "_name" in texts[i][s:e])
    assert all(not found[i] for i in range(605, len(texts)))
    assert learn_randomness(table.limit(0)).shape == (128, 128)


def test_window_tables_stay_small():
    rng = random.Random(5)
    # Made up: items in which nearly every word is new, the costliest case.
    items = [(str(i), words(rng, 80, "abcdefghijklmnop")) for i in range(2000)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    (search,) = build_searches(items)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 20 * size and peak < 40 * size
    own = items[7][1].encode().split()
    assert [(start, found) for start, found in search.find([b"x", *own])] == [(i, {"7"}) for i in range(1, len(own) - 8)]


def test_benchmark_passages(spark):
    rng = random.Random(2)
    items = [words(rng, n, "abc") for n in (30, 12, 10, 4, 1)] + [None, "", "..."]
    texts = [words(rng, 200, "abc") for _ in range(30)]
    for i in range(0, 30, 3):
        part = items[i % 5].split()
        start = rng.randrange(max(1, len(part) - 11))
        texts[i] = " ".join([texts[i][:300], *part[start : start + 11], texts[i][300:]]).upper().replace(" ", ", ")
    texts += ODD
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    for max_bytes in (1 << 20, 60):
        got = {r.doc_id: r for r in find_benchmark_passages(docs(spark, texts), benchmark, max_bytes=max_bytes).collect()}
        clean = {r.doc_id for r in drop_contaminated(docs(spark, texts), benchmark, max_bytes=max_bytes).collect()}
        for i, text in enumerate(texts):
            own, hit, found = split(text), set(), set()
            for item, passage in enumerate(items):
                w = split(passage)
                size = min(10, len(w))
                windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if size else set()
                for k in range(len(own) - size + 1):
                    if tuple(own[k : k + size]) in windows:
                        hit |= set(range(k, k + size))
                        found.add(str(item))
            assert (got[i].n_words, got[i].items) == (len(own), sorted(found))
            assert {k for h in got[i].hits for k in range(h.start, h.end)} == hit
            assert (i in clean) == (not hit)


def test_private_data(spark):
    # Made up: reserved domains, numbers and test cards.
    texts = [
        "write a.b+c@mail.example.com. or x@y, @z.example", "10.0.0.1.2 999.1.1.1 1.2.3", "4111 1111 1111 1111 and 4111111111111112",
        "call +1 (555) 010-9999 now", "call +1 (555) 010-9999 4111111111111111 now", "IBAN: GB82WEST12345698765432 x", "see https://me:pw@example.org/a",
        "a@b.example@c.example", *ODD,
    ]
    got = {r.doc_id: r for r in find_private_data(docs(spark, texts)).collect()}
    plain = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in got[i].spans]
    joined = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in got[i].joined]
    assert plain(0) == [("email", "a.b+c@mail.example.com")]
    assert plain(1) == [("ip", "10.0.0.1")]
    assert plain(2) == [("card", "4111 1111 1111 1111")] and joined(2) == []
    assert plain(3) == [("phone", "+1 (555) 010-9999")]
    assert plain(4) == [] and joined(4) == [("card", "4111111111111111"), ("phone", "+1 (555) 010-9999")]
    assert joined(6) == [("login", "https://me:pw@example.org")]
    assert plain(7) == [("email", "a@b.example")]
    assert mask(texts[4]) == "call [PHONE] [CARD] now"
    masked = {r.doc_id: r.text for r in mask_private_data(docs(spark, texts)).collect()}
    assert masked[8] is None and masked[3] == "call [PHONE] now" and masked[13] == texts[13]


def test_account_numbers_in_any_case():
    # Made up: numbers that belong to nobody. The first letter grows in lower case.
    cues = ["Account Number: ", "ACCOUNT NO: ", "Passport No. ", "Tax ID: ", "National ID: ", "tax id ", "Iban NR "]
    for cue in cues:
        for before in ("", "\u0130 "):
            assert mask(f"{before}{cue}X12345678, paid") == f"{before}{cue}[ACCOUNT], paid"
    assert mask("Accounting 12345678") == "Accounting 12345678"


def test_packing(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.choice((1, 20, 300, 3000))) for _ in range(80)] + ODD
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(docs(spark, texts).repartition(3), folder).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [t for p in pieces for t in p.ids] == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 2048
    short = [s for s in by_sequence.values() if sum(p.length for p in s) < 2048]
    assert len(short) <= 3  # one per task


def test_tokens_of_very_long_blank_runs():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    long = 1_000_000
    texts = [
        " " * long + "a", "a b\n" + "\n" * long + "b <|endoftext|>", "x" + " \n\t" * (long // 3), "\n" * long + " 1" + "\u3000" * 60_000 + "!",
        " " * 50_000, " " * 50_001 + "'s", "\n" * 120_000 + "\x1c" + "\r\n" * 60_000 + "z",
    ]
    for text in texts:
        assert encode(text, folder) == plain.encode(text, add_special_tokens=False).ids


def test_control_strings_get_their_ids_on_request():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    # Made up: texts that hold the vocabulary's control string.
    for text in ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>", "<|endoftext"]:
        assert encode(text, folder, CONTROL) == plain.encode(text, add_special_tokens=False).ids
        plain.encode_special_tokens = True
        assert encode(text, folder) == plain.encode(text, add_special_tokens=False).ids
        plain.encode_special_tokens = False


def test_packer_follows_sum_of_squares():
    packer, rng = WindowPacker(12), random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 12)
        before = Counter({level: len(w) for level, w in packer.open.items() if w})
        options = []
        for level in [0, *before]:
            if level + n <= 12:
                after = before.copy()
                after[level] -= level > 0
                after[level + n] += level + n < 12
                options.append(sum(v * v for v in after.values()))
        packer.place((0, 0, np.zeros(n), n))
        assert sum(len(w) ** 2 for w in packer.open.values()) == min(options)


def test_sharding(spark):
    texts = ["same"] * 200 + [str(i) for i in range(300)] + ODD
    table = docs(spark, texts)
    rows = shard_rows(table).collect()
    source = {r.doc_id: r.source for r in table.collect()}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for name, n in Counter(source.values()).items():
        mixed = Counter(r.shard for r in rows if source[r.doc_id] == name)
        assert all(abs(mixed[s] - n / 8) < 3 for s in range(8))
    assert shard_rows(table.limit(0)).count() == 0


def test_languages(spark):
    rng = random.Random(5)
    sounds = {"xx": ["ka", "ti", "ro"], "yy": ["sch", "ung", "ei"], "zz": ["да", "ни", "ко"]}
    say = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    langs = [rng.choice(list(sounds)) for _ in range(150)]
    model = learn_languages(docs(spark, [say(lang, 30) for lang in langs] + [None, "1"], [*langs, "xx", None]))
    assert model.languages == ["xx", "yy", "zz"]
    mixed = say("xx", 40) + " " + say("yy", 60)
    got = label_spans(docs(spark, [say("zz", 5), mixed, "123 !", *ODD[:3]]), model).orderBy("doc_id").collect()
    assert [r.lang for r in got] == ["zz", "yy", UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN]
    assert [(s.lang, mixed[s.start : s.end].count(" ") + 1) for s in got[1].spans] == [("xx", 40), ("yy", 60)]
    held = [rng.choice(list(sounds)) for _ in range(300)]
    guessed = label_texts([say(lang, 8) for lang in held], model, 40.0)[0]
    assert np.mean([a == b for a, b in zip(held, guessed)]) > 0.98
    kept = keep_known_languages(docs(spark, [say("zz", 5), None, "12", mixed]), model).collect()
    assert sorted(r.doc_id for r in kept) == [0, 3]
    assert label_texts(["abc"], learn_languages(docs(spark, [None])), 40.0)[0] == [UNKNOWN]


def test_scripts_of_no_learned_language(spark):
    latin = ["the cat sat on the mat", "die Katze saß auf der Matte"]
    model = learn_languages(docs(spark, latin, ["en", "de"]))
    texts = [*latin, "кошка сидела на коврике", "猫坐在垫子上", "a猫坐在垫子上", "the cat is called 猫咪", "the word кот", "12 猫"]
    kept = keep_known_languages(docs(spark, texts), model).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 5, 6]


def test_texts_unlike_all_learned_languages(spark):
    # Made-up languages; the third uses the same letters in other orders.
    rng = random.Random(8)
    sounds = {"xx": ["ka", "ti", "ro"], "yy": ["sch", "ung", "ei"], "other": ["kto", "gsi", "rhea"]}
    say = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    model = learn_languages(docs(spark, [say(lang, 30) for lang in ("xx", "yy") * 40], ["xx", "yy"] * 40))
    texts = [say("xx", 50), say("other", 50), f"{say('xx', 30)} {say('yy', 30)}", say("other", 1), f"{say('yy', 50)} {say('other', 10)}"]
    kept = keep_known_languages(docs(spark, texts), model).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3, 4]


def test_language_stage_without_labels(spark):
    texts = ["the cat", "кошка", "猫", "12", "", None]
    unlabelled = docs(spark, texts, [None] * len(texts))
    kept = known_language(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2]


def test_quality(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(60, 300)) for _ in range(240)]
    texts += ["### ".join(words(rng, 100).split()), words(rng, 19), (words(rng, 10) + " ") * 6, "a b\nc\na b\n \n \n" + words(rng, 40), *ODD]
    rows = {r.doc_id: r for r in judge_quality(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall("[^\x20\x09-\x0d]+", text or "")
        places = defaultdict(list)
        for k in range(len(own) - 7):
            places[tuple(own[k : k + 8])].append(k)
        again = {x for v in places.values() if len(v) > 1 for k in v for x in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        r = rows[i]
        counted = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted
        assert r.base_failed == (len(own) < 20 or 100 * len(again) > 30 * len(own))
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(240)) and not rows[240].kept
    assert judge_quality(docs(spark, texts).limit(0)).count() == 0


def _groups(texts: list, width: int, percent: int) -> dict:
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("small", [False, True])
def test_near_duplicates(spark, monkeypatch, small):
    if small:  # many blocks, groups, parts and slices of ids
        for name, value in (("BLOCK_TOKENS", 500), ("GROUP_SETS", 3), ("QUERIES_PER_TASK", 5), ("WANTED_IDS", 20)):
            monkeypatch.setattr(near, name, value)
    rng, texts = random.Random(7), []
    shared = words(rng, 40)
    for _ in range(12):
        base = words(rng, rng.choice((5, 30, 120))).split()
        for _ in range(rng.randint(1, 9)):
            edited = [words(rng, 1) if rng.random() < 0.015 else w for w in base]
            texts.append(" ".join(edited) if rng.random() < 0.7 else " ".join(base).upper())
    texts += [f"{shared} {words(rng, 60)}" for _ in range(20)] + ODD + ODD
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicate_groups(docs(spark, texts), 4, 85).collect()}
    want = _groups(texts, 4, 85)
    assert got == want
    kept = near.drop_near_duplicates(docs(spark, texts), 4, 85).collect()
    assert sorted(r.doc_id for r in kept) == sorted({g for _, g in want.values()})


def test_one_row_of_each_group_with_repeated_or_missing_ids(spark):
    first, second, third, fourth = (words(random.Random(i), 60) for i in range(4))
    rows = [
        (1, first), (1, first), (2, first + " end"), (2, second), (3, second), (None, third), (None, third + " end"), (None, first),
        (4, fourth), (5, None), (5, None), (6, ""), (None, None),
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    kept = near.drop_near_duplicates(table)
    assert kept.columns == table.columns
    found = sorted(((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in kept.collect()))
    assert found == sorted([(1, first), (2, second), (0, third), (4, fourth), (5, ""), (6, ""), (0, "")])
    named = table.selectExpr("cast(doc_id as string) as doc_id", "text")
    assert near.drop_near_duplicates(named.unionByName(named)).where("doc_id is not null").count() == 5


def test_near_duplicates_without_rows_or_ids(spark):
    none = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    rows = near.near_duplicate_groups(none).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (3, 3), (3, 3)]
    assert near.near_duplicate_groups(none.limit(0)).count() == 0
