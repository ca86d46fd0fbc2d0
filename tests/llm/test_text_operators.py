"""Text operators against plain versions of what they compute, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnaround.llm import chat, language, mixing, near_duplicates, nearest, packing, secret_scan, token_counts
from turnaround.llm.fingerprints import (
    _by_pairs,
    _by_words,
    anchors,
    common_in_order,
    fingerprint,
    fingerprint_pairs,
    likeness,
    read_fingerprint,
)
from turnaround.llm.tokenizer import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string, score string"
rng = random.Random(5)


def sentence(n: int, vocabulary: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(vocabulary, k=4)) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, and empty, blank, missing and very long ones."""
    base, shared = sentence(120), sentence(30)
    near = [base.replace(word, "changed", 1) for word in base.split()[:6]]
    return [None, "", " \n\t", "one", "Öne тwo three", base, base, base.upper(), *near, shared + sentence(40), sentence(50) + shared, sentence(30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, 0, "x", "y", "z") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def token_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {i: library.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    words = {i: t.encode().lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for i, w in words.items()}
    classes = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    found = near_duplicates.near_duplicates(docs, width=2).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"], r["kept"]) for r in found} == {
        i: (c, len(sets[i]), c == i) for i, c in classes.items()
    }


def test_language_of_unseen_texts(spark):
    # Made-up languages: each writes with letters of its own.
    letters = {"en": "theandof", "de": "derundß", "fr": "léçauoi", "es": "ñlosció"}
    rows = [(i, sentence(20, letters[lang]), lang) for i, lang in enumerate([*letters] * 40)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(sentence(12, letters[lang]))[0] for lang in letters] == [*letters]
    assert [model.predict(text) for text in (None, "", "12 .")] == [("und", 0.0)] * 3
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("word") == ("und", 0.0)


def test_secrets_by_pattern_and_by_model(spark):
    # Made-up credentials, drawn at random.
    key = "".join(random.Random(1).choices(secret_scan.ALPHABET[:62], k=40))
    texts = [f"{sentence(30)} {key} {sentence(5)}", 'Token: "abc" secret:token:abcdefgh', f"api_key = '{key}'", "ſecret=abcdef", None]
    rows = [(i, text) for i, text in enumerate([*texts, *(sentence(50, "etaoin").replace(" ", "_", 25) for _ in range(50))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.scan(docs, secret_scan.train(docs)).collect()}
    at = texts[0].index(key)
    assert found[0]["spans"] == f"random:{at}:{at + 40}" and found[0]["base_sha256"] == sha256(b"").hexdigest()
    assert [found[i]["n_assign"] for i in range(5)] == [0, 0, 1, 0, 0]
    assert all(found[i]["spans"] == "" for i in range(3, len(rows)))


def test_top_k_equals_all_products(spark):
    values = np.random.default_rng(3).integers(-9, 9, (300, 4)) / 8
    values[100:200] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (301, [1.0, None]), (302, [float("nan")])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = vectors.select("vec_id", nearest.whole_steps("embedding").alias("vector"))
    found = nearest.top_k(vectors, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect()
    steps = np.floor(values * 256).astype(int)
    best = lambda q: sorted((i for i in range(300) if i != q), key=lambda i: (-(steps[i] @ steps[q]), i))[:5]
    assert [tuple(r) for r in found] == [(q, n + 1, i, steps[i] @ steps[q]) for q in range(0, 300, 7) for n, i in enumerate(best(q))]
    assert nearest.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_token_counts_and_their_cache(docs, texts, token_ids, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, f"{scratch_dir}/cache").collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == {
            i: (len(t.encode()), len(token_ids[i])) for i, t in texts.items()
        }
    cached = docs.sparkSession.read.parquet(f"{scratch_dir}/cache")
    assert cached.count() == cached.select("digest").distinct().count()


def test_packing_returns_every_token(docs, token_ids):
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), window=64).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and len(documents.setdefault(p["doc_id"], [])) == p["start"]
        documents[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert documents == {i: [*ids, 2] for i, ids in token_ids.items()}
    assert all(sum(n for _, n in s) == 64 for i, s in sequences.items() if i < max(sequences))
    assert all(at == sum(n for _, n in sorted(s)[:k]) for s in sequences.values() for k, (at, _) in enumerate(sorted(s)))


def test_packing_keeps_the_order_of_files(spark, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    # The later a file, the larger it is; Spark reads large ones first.
    for i in range(6):
        rows = [(100 * i + k, sentence(50 * (i + 1))) for k in range(20)]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{i + 7}")
    files = spark.read.parquet(*(f"{scratch_dir}/{i + 7}" for i in range(6)))

    def order(docs):
        pieces = packing.pack(docs, path, window=64).where("start = 0").orderBy("sequence_id", "offset").collect()
        return [p["doc_id"] for p in pieces]

    ids = [100 * i + k for i in range(6) for k in range(20)]
    assert order(files) == order(files.coalesce(1)) == ids
    assert order(files.orderBy(F.desc("doc_id"))) == ids[::-1]
    assert order(files.join(files.select("doc_id"), "doc_id").orderBy("doc_id")) == ids
    assert sorted(order(files.union(files).coalesce(1))) == sorted(ids * 2)


def test_mix_comes_near_its_targets(spark):
    assert mixing.share_budget([100, 10, 0], [1, 1, 1], 110, 3) == [80, 30, 0]
    rows = [(i, None if i % 4 == 3 else f"s{i % 4}", 1 + i % 7) for i in range(2000)]
    mix = mixing.mix_schedule(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    taken = mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.size("finish")).alias("taken")).collect()
    assert [r["source"] for r in sorted(taken, key=lambda r: -r["target"])][:1] in (["s0"], [None])
    assert all(abs(r["taken"] - r["target"]) < 15 for r in taken)


def test_conversations_read_back(spark):
    # Made-up turns, some of them control strings of chat templates.
    rows = [(1, 0, "system", "be <|brief|>"), (1, 1, None, None), (2, 0, "assistant", "&lt;</s>[INST]")]
    rows += [(1, i, "assistant" if i % 2 else "user", sentence(20) + "</s>") for i in range(2, 40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.read_back(chat.format_conversations(turns, budget=200, history=40)).orderBy("conv_id", "window").collect()
    said = [(w["conv_id"], t["role"], t["text"]) for w in windows for t in w["turns"]]
    assert said == [(c, role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2])]
    assert "".join(w["loss_text"] for w in windows) == "".join(t for _, role, t in said if role == "assistant")
    assert len(windows) > 5 and all(w["formatted"].startswith("<|system|>") for w in windows if w["conv_id"] == 1)


def test_fingerprints_follow_edits(docs, texts):
    found = {r["doc_id"]: r for r in fingerprint_pairs(docs).collect()}
    order = sorted(texts)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert found[i]["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert found[i]["edited_fingerprint"] == fingerprint(edited) and found[i]["fingerprint"] == fingerprint(texts[i])
    one, other = sentence(400), sentence(400)
    assert likeness(fingerprint(one), fingerprint(one + other)) > 0.3 > likeness(fingerprint(one), fingerprint(other)) == 0


def test_fingerprints_keep_a_passage_at_any_length():
    passage, one, other = sentence(60), sentence(25_000), sentence(25_000)
    texts = ["", "short", "a" * 500, passage, one + passage + other, other + passage + one[:5000]]
    for text in texts:
        with np.errstate(over="ignore"):
            assert all(np.array_equal(a, b) for a, b in zip(read_fingerprint(fingerprint(text)), anchors(text), strict=True))
    assert 0 < likeness(fingerprint(one + passage), fingerprint(other + passage)) < 0.01
    assert 0.99 < likeness(fingerprint(one), fingerprint(one[:60_000] + passage + one[60_300:])) < 1


def test_likeness_sees_what_moved():
    one, two, three = sentence(400), sentence(400), sentence(400)
    assert 0.3 < likeness(fingerprint(one + two), fingerprint(two + one)) < 0.4
    assert 0.45 < likeness(fingerprint(one + two + three), fingerprint(two + one + three)) < 0.55
    assert 0.3 < likeness(fingerprint(one), fingerprint(one * 3)) < 0.4


def test_common_order_equals_the_table_of_lengths():
    for _ in range(300):
        first, second = (rng.choices(range(rng.choice([2, 5, 40])), k=rng.randrange(60)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for a in first:
            before, row = row, [0]
            for i, b in enumerate(second):
                row.append(before[i] + 1 if a == b else max(row[i], before[i + 1]))
        assert common_in_order(first, second) == _by_pairs(first, second) == _by_words(first, second) == row[-1]
