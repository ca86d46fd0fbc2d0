"""The corpus pipeline's stages, one after another, on made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from turnaround.scratch import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_in_their_order(spark, scratch_dir):
    rng = random.Random(4)
    # Made-up languages with letters of their own, and a made-up credential.
    letters = {"en": "theandof", "de": "derundßä"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    secret = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
    rows = [(i, text(lang), lang, f"s{i % 2}", 0) for i, lang in enumerate([*letters] * 40)]
    rows += [(100, rows[0][1], None, "s0", 0), (101, rows[1][1], "en", "s1", 0), (102, text("de") + f" password = {secret}", None, "s0", 0)]
    rows += [(103, None, "en", "s0", 0), (104, "12 .", "en", None, 0), (105, "", None, "s0", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, scratch_dir), name)
        after[name] = docs
        assert name == "packing" or docs.columns == before.columns
    languages = {r["doc_id"]: r["lang"] for r in after["language"].collect()}
    assert languages == {i: "en" if i == 100 else "de" if i in (101, 102) else lang for i, _, lang, _, _ in rows if i < 103}
    assert {r["doc_id"] for r in after["near_duplicates"].collect()} == {*languages} - {100, 101}
    clean = {r["doc_id"]: r["text"] for r in after["secrets"].collect()}
    assert secret not in clean[102] and clean[5] == rows[5][1] and len(clean) == len(languages) - 2
    assert {r["doc_id"] for r in after["mixing"].collect()} <= {*clean}
    lengths = after["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert [r["n"] for r in lengths[:-1]] == [4096] * (len(lengths) - 1)
