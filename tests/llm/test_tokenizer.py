"""Encoding by words against the tokenizer library, on texts where letters' forms could matter."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Tokenizer

from turnaround.llm import tokenizer


def test_ids_equal_the_library(monkeypatch):
    rng = random.Random(6)
    parts = ["Word", "word", "WORD,", "it's", "It'S,", ".,", "...", "a.b", "e.g.,", "É,", "J̌", "İ.", "ſ", "K.", "İ", "<|endoftext|>", "<|EndOfText|>",
             "<|", "12.5", "x1,2", "\n", "\t", " ", " ", "don't.", "漢字,", "ß.", "́", "é", "é,", "😀,", "", "a" * 300]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "  ", "\n"]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    path = tokenizer.tokenizer_file("word_bpe_49k.json")
    content, _ = tokenizer.read_tokenizer(path)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    words = tokenizer.TextEncoder(content)
    assert words.plain_forms
    assert [ids.tolist() for ids in words.encode(pa.array(texts))] == expected
    # A cache that starts anew all the time gives the same.
    monkeypatch.setattr(tokenizer, "CACHED_BYTES", 1000)
    found = [ids.tolist() for i in range(0, 3000, 50) for ids in words.encode(pa.array(texts[i : i + 50]))]
    assert found == expected
