"""Language identification: the family first, then the language among its relatives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNKNOWN = "und"
# Hash buckets of byte trigrams, and how many labelled documents the classifiers learn from at most.
FEATURES = 8192
SAMPLE_DOCS = 2000


def features(text: str) -> np.ndarray:
    """Hashed byte trigrams of the whole lower-case text, as a vector of length 1."""
    codes = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> 19
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def linear_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    ``side`` is 1, -1, or 0 for rows that take no part; so all classifiers share one matrix.
    """
    y = side.astype(np.float32)
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead)) * y * share
        new = ahead - 0.25 * (penalty * ahead - 2 * (short @ x))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    """One-versus-one classifiers between families and between the languages of each."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def _winner(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """Most duels won, then the largest sum of margins; the score is that of the closest duel."""
        own = {name: [m if a == name else -m for (a, b), m in margins.items() if name in (a, b)] for name in names}
        best = max(names, key=lambda name: (sum(m > 0 for m in own[name]), sum(own[name])))
        return best, 1 / (1 + np.exp(-3 * min(own[best], default=np.inf)))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        margins = dict(zip(self.pairs, (features(text) @ self.weights[:-1] + self.weights[-1]).tolist(), strict=True))
        among = lambda names: {p: margins[p] for p in combinations(names, 2)}
        family, sure = self._winner(list(self.families), among([*self.families]))
        language, surely = self._winner(self.families[family], among(self.families[family]))
        return language, float(min(sure, surely))


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit the classifiers on rows (text, lang), rows without either left out.

    About ``sample_docs`` different texts are used, as many of each language,
    chosen by a hash of the text; their features come to the driver, so the
    bound also bounds its memory.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return LanguageModel({}, [], np.zeros((FEATURES + 1, 0)))
    each = sample_docs / len(counts)
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, each / n)])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = [features(text) for text in frame["text"]]
            places = [np.flatnonzero(v).astype(np.uint16) for v in vectors]
            values = [v[p].tobytes() for v, p in zip(vectors, places, strict=True)]
            yield pd.DataFrame({"lang": frame["lang"], "places": [p.tobytes() for p in places], "values": values})

    sample = labelled.where(chosen).select("lang", "text").distinct()
    rows = sample.mapInPandas(describe, "lang string, places binary, values binary").collect()
    langs = np.array([row["lang"] for row in rows])
    x = np.zeros((len(rows), FEATURES + 1), np.float32)
    x[:, -1] = 1  # for the bias
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["values"], np.float32)
    del rows
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for lang in counts:
        families.setdefault("family " + family_of.get(lang, lang), []).append(lang)
    duels = [*combinations(families, 2), *(pair for members in families.values() for pair in combinations(members, 2))]
    weights = []
    for a, b in duels:
        first, second = (np.isin(langs, families.get(name, [name])) for name in (a, b))
        weights.append(linear_svm(x, first.astype(int) - second))
    return LanguageModel(families, duels, np.array(weights).T.reshape(FEATURES + 1, len(duels)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace lang_pred and score (0 to 1); a text that is null or has no letter is ``und`` with 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_language", predict("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def held_out() -> Column:
    """The quarter of documents kept back from learning, by checksum of their ID."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with models that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out())
    model = learn(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
