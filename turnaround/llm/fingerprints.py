"""Document fingerprints from closed syncmers."""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Substrings of K code points are anchors when the least of their inner substrings of S lies at an edge.
K, S = 20, 8
# Twelve starts in a row include an anchor's, so the step from one anchor to the next fits a byte.
ENTRY = np.dtype([("hash", ">u8"), ("step", "u1")])
# Documents are put in order in ranges of about this many bytes.
RANGE_BYTES = 16_000_000
# Results leave a task whenever their texts have this many characters.
BATCH_CHARS = 4_000_000
FIRST = -(2**63)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every closed syncmer of the whole text, in order.

    Whether a substring is one depends on itself alone, so equal passages have
    equal anchors wherever they stand.  A shorter text is one anchor; an empty
    one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int64), codes
    size = min(S, len(codes))
    inner = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        inner = inner * _FACTOR + codes[i : len(inner) + i]
    inner = _mixed(inner)
    if len(codes) < K:
        total = np.uint64(len(codes))
        for value in inner:
            total = _mixed(np.array([total * _FACTOR + value]))[0]
        return np.zeros(1, np.int64), np.array([total])
    window = K - S
    least = inner[: len(inner) - window].copy()
    for i in range(1, window + 1):
        np.minimum(least, inner[i : len(least) + i], out=least)
    starts = np.flatnonzero((inner[: len(least)] == least) | (inner[window:] == least))
    # Three inner substrings cover the whole one.
    return starts, _mixed((inner[starts] * _FACTOR + inner[starts + S]) * _FACTOR + inner[starts + window])


def fingerprint(text: str) -> str:
    """Every anchor of the text in order, as 12 base64 characters each: its hash and its step from the anchor before."""
    with np.errstate(over="ignore"):
        starts, hashes = anchors(text)
    entries = np.empty(len(starts), ENTRY)
    entries["hash"], entries["step"] = hashes, np.diff(starts, prepend=0)
    return b64encode(entries.tobytes()).decode()


def read_fingerprint(found: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every anchor, as ``anchors`` gave them."""
    entries = np.frombuffer(b64decode(found), ENTRY)
    return np.cumsum(entries["step"], dtype=np.int64), entries["hash"].astype(np.uint64)


def likeness(one: str, other: str) -> float:
    """Share of common anchors of two texts (0 to 1) from their fingerprints.

    Anchors are common where they come in the same order in both texts, each
    occurrence once: of two passages that changed places, the longer one counts.
    """
    if one == other:
        return 1.0
    first, second = (read_fingerprint(x)[1].tolist() for x in (one, other))
    common = common_in_order(first, second)
    return common / (len(first) + len(second) - common)


def common_in_order(first: list[int], second: list[int]) -> int:
    """Length of the longest common subsequence."""
    shared = set(first).intersection(second)
    first, second = ([x for x in values if x in shared] for values in (first, second))
    ends = 0
    for _ in range(2):
        same = next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), min(len(first), len(second)))
        first, second, ends = first[same:][::-1], second[same:][::-1], ends + same
    if not first or not second:
        return ends
    times = Counter(second)
    # Few pairs of equal values are followed one by one; many, as in repetitive texts, 64 to a machine word.
    few = sum(times[x] for x in first) <= max(len(first), len(second)) + len(first) * len(second) // 2000
    return ends + (_by_pairs if few else _by_words)(first, second)


def _by_pairs(first: list[int], second: list[int]) -> int:
    """Hunt and Szymanski's method: the least end in ``second`` of a common subsequence of each length."""
    places = defaultdict(list)
    for i in range(len(second) - 1, -1, -1):
        places[second[i]].append(i)
    least = []
    for value in first:
        for i in places[value] if value in places else ():
            at = bisect_left(least, i)
            least[at : at + 1] = [i]
    return len(least)


def _by_words(first: list[int], second: list[int]) -> int:
    """Hyyrö's method: a row of the table of lengths is one number, with a zero bit wherever the length grows."""
    values = np.array(second, np.uint64)

    @lru_cache(256)
    def places(value: int) -> int:
        return int.from_bytes(np.packbits(values == np.uint64(value), bitorder="little").tobytes(), "little")

    row = full = (1 << len(second)) - 1
    for value in first:
        met = row & places(value)
        row = (row + met | row - met) & full
    return len(second) - row.bit_count()


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (range, doc_id, text, last) such that each text's successor by doc_id follows it in its partition.

    Ranges of IDs go to partitions whole; the first document of a range also
    closes the range before it, marked ``last``, and the very first one closes
    the last range.  A null ID comes before all others; rows that share an ID
    are ordered by text.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, size // RANGE_BYTES)
    # One bound a range reaches the driver.
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    number = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    placed = docs.withColumn("range", number)
    heads = placed.groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    before = {head["doc_id"]: heads[i - 1]["range"] for i, head in enumerate(heads)}
    closes = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")] if before else F.lit(None)
    own = F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("last"))
    copy = F.struct(closes.cast("int").alias("range"), F.lit(True).alias("last"))
    rows = placed.select("doc_id", "text", F.inline(F.when(closes.isNull(), F.array(own)).otherwise(F.array(own, copy))))
    return rows.repartition("range").sortWithinPartitions("range", "last", "doc_id", "text")


def fingerprint_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprint of each whole text, of the text with its second half replaced by the next document's start, and their likeness."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous, rows, size = None, [], 0
        for frame in frames:
            for place, last, doc_id, text in zip(frame["range"], frame["last"], frame["doc_id"], frame["text"], strict=True):
                if previous and previous[0] == place and not previous[1]:
                    rows.append(_compared(*previous[2:], text, own := fingerprint(text)))
                else:
                    own = fingerprint(text)
                previous, size = (place, last, doc_id, text, own), size + len(text)
                if size >= BATCH_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    columns = [c.split()[0] for c in schema.split(", ")]
    found = with_next_text(docs).select("range", "last", "doc_id", "text").mapInPandas(compare, schema)
    return found.withColumn("doc_id", F.when(F.col("doc_id") != FIRST, F.col("doc_id")))


def _compared(doc_id: int, text: str, own: str, following: str, next_fingerprint: str) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = fingerprint(edited)
    digest = sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_fingerprint)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's fingerprint answers to an edit of half its text, and to another document."""
    return fingerprint_pairs(spark.read.parquet(f"{folder}/documents.parquet"))
