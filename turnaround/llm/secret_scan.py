"""Finding secrets: known patterns, and strings that a character model takes for random."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Strings the character models judge, and the shorter ones they may learn from.
LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ANY_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")
# The models learn from about this many documents.
SAMPLE_DOCS = 5000
# Mean log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 0.7

Span = tuple[str, int, int]
_CODE = np.zeros(128, np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, as (kind, start, end) in code points."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character of the alphabet follows each other one."""
    n = len(ALPHABET)
    counts = np.zeros(n * n, np.int64)
    for string in strings:
        codes = _CODE[np.frombuffer(string.encode("ascii"), np.uint8)]
        np.add.at(counts, codes[:-1] * n + codes[1:], 1)
    return counts


def random_strings(n: int, seed: int = 0) -> list[str]:
    """Labelled samples of random strings: keys in base 64, base 62, upper case and hex."""
    rng = random.Random(seed)
    alphabets = (ALPHABET[:64], ALPHABET[:62], ALPHABET[:26] + ALPHABET[52:62], "0123456789abcdef")
    return ["".join(rng.choices(alphabets[i % 4], k=40)) for i in range(n)]


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Log-likelihood ratio of each character transition, random string against ordinary identifier.

    Random samples are drawn from key alphabets and joined by what the fixed
    patterns find; ordinary ones are the other strings of about ``sample_docs``
    documents, chosen by a hash of their text.  Only transition counts leave
    the tasks.
    """
    every = max(1, docs.count() // sample_docs)
    n = len(ALPHABET) ** 2

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, ordinary = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for frame in frames:
            for text in frame["text"]:
                spans = pattern_spans(text)
                found += transitions([s for _, a, b in spans for s in ANY_STRING.findall(text[a:b])])
                for _, a, b in spans:
                    text = text[:a] + " " * (b - a) + text[b:]
                ordinary += transitions(ANY_STRING.findall(text))
        yield pd.DataFrame({"found": [found.tolist()], "ordinary": [ordinary.tolist()]})

    sample = docs.select("text").where("text is not null").where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    counts = sample.mapInPandas(count, "found array<long>, ordinary array<long>")
    summed = counts.select(F.posexplode(F.arrays_zip("found", "ordinary")).alias("at", "n")).groupBy("at")
    rows = summed.agg(F.sum("n.found").alias("found"), F.sum("n.ordinary").alias("ordinary")).collect()
    model = np.zeros((2, n))
    for row in rows:
        model[:, row["at"]] += row["found"], row["ordinary"]
    model[0] += transitions(random_strings(20_000))
    return _log_shares(model[0]) - _log_shares(model[1])


def _log_shares(counts: np.ndarray, weight: float = 500.0) -> np.ndarray:
    """Log probability of each next character; where a pair is rare, its second character's own share counts."""
    counts = counts.reshape(len(ALPHABET), -1)
    alone = counts.sum(axis=0) + 0.5
    alone /= alone.sum()
    return np.log((counts + weight * alone) / (counts.sum(axis=1, keepdims=True) + weight))


def randomness(model: np.ndarray, string: str) -> float:
    """Mean log-likelihood ratio per transition; above 0 the string looks more random than ordinary."""
    codes = _CODE[np.frombuffer(string.encode("ascii"), np.uint8)]
    return float(model[codes[:-1], codes[1:]].mean())


def secret_spans(text: str, model: np.ndarray, threshold: float = THRESHOLD) -> list[Span]:
    """All secrets of a text by start, then kind; random strings only where no pattern matched."""
    spans = pattern_spans(text)
    taken = list(spans)
    for match in LONG_STRING.finditer(text):
        a, b = match.span()
        if randomness(model, match[0]) >= threshold and not any(s < b and a < e for _, s, e in taken):
            spans.append(("random", a, b))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Spans of secrets in each whole text (doc_id, spans as an array of structs); null is empty."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [secret_spans(text, model) if text else [] for text in frame["text"]]
            n = [[sum(kind == k for kind, _, _ in spans) for spans in found] for k in KINDS[:3]]
            base = [joined([s for s in spans if s[0] != "random"]) for spans in found]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"], "n_assign": n[0], "n_access": n[1], "n_hex": n[2],
                    "base_sha256": [sha256(x.encode()).hexdigest() for x in base],
                    "spans": [joined(spans) for spans in found],
                }
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, schema)


def redact(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets; other columns as they are."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _redacted(text, secret_spans(text, model)) if text else text)

    return docs.withColumn("text", clean("text"))


def _redacted(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan(docs, train(docs))
