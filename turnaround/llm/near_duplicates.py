"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from turnaround.llm.graph import components
from turnaround.llm.memory import give_back_memory
from turnaround.scratch import small_side, written

# A band joins the minimum and maximum of three permutations.  Texts of similarity 0.8 share
# none of the 40 bands with a chance of 5 in a million.
BANDS = 40
PERMUTATIONS_PER_BAND = 3
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**31, BANDS * PERMUTATIONS_PER_BAND, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * PERMUTATIONS_PER_BAND, np.uint32)
_MIX = _rng.integers(0, 2**63, 2 * PERMUTATIONS_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
# A sketch keeps 8 bits of all 240 values.  At a similarity of 0.8 two sketches agree in fewer than
# this share of them with a chance of about 1 in 10,000.
SKETCH_SHARE = 0.7
# Band-mates compared in one piece; larger bands are cut into pairs of blocks.
BLOCK = 1024


def shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct 64-bit hashes of a text's word shingles, sorted.

    Words are what white space separates, with A-Z in lower case.  Fewer words
    than ``width`` make one shingle; no word makes none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : len(words) - width + 1 + i]
    return np.unique(found)


def min_max_signature(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """One 64-bit key a band, from the least and greatest values under its permutations, and a sketch of all values."""
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    high = np.zeros(len(_FACTORS), np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        values = short[at : at + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    rows = np.hstack([low.reshape(BANDS, -1), high.reshape(BANDS, -1)]).astype(np.uint64)
    keys = (rows * _MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    keys = ((keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)).view(np.int64)
    return keys, (np.concatenate([low, high]) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def _signed(docs: DataFrame, width: int) -> DataFrame:
    names = ["doc_id", "n_shingles", "content", "bands", "sketch"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text.as_py(), width)
                bands, sketch = min_max_signature(found) if len(found) else (None, None)
                rows.append((len(found), xxh3_128_digest(found.tobytes()), bands, sketch))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)
        give_back_memory()

    schema = "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = written(pairs, "candidate-pairs")
    nodes = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-docs")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small_side(nodes, nodes.count()), "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id"])

    # One text at a time leaves Arrow's memory, as a batch may hold many long ones.
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            similar = []
            for a, one, other in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, first = a, shingles(one.as_py(), width)
                second = shingles(other.as_py(), width)
                common = len(np.intersect1d(first, second, assume_unique=True))
                similar.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
        give_back_memory()

    named = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return written(pairs.join(named("b"), "b").join(named("a"), "a").mapInArrow(test, "a long, b long"), "confirmed-links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` on word shingles.

    Documents with equal shingle sets are one node, named by its smallest ID.
    Nodes that share a band are candidates: first each against one pivot of
    its band, which joins most copies at one comparison each, then all
    band-mates that are not in one class yet.  Every link is confirmed on the
    full sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the class)
    and kept (whether that is the document itself), one row per input row.
    Texts without words are linked with nothing.  Rows without a doc_id take no
    part and are kept.
    """
    signed = written(_signed(docs, width), "signatures")
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("content")
    nodes = written(
        nodes.agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first(F.struct("bands", "sketch")).alias("signature")
        ),
        "shingle-sets",
    )
    buckets = nodes.select("node", "n", F.explode("signature.bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = written(buckets.join(crowded.select("band"), "band"), "shared-bands")
    pivots = buckets.groupBy("band").agg(F.min(F.struct("node", "n")).alias("pivot"))
    stars = buckets.join(pivots, "band").where("node != pivot.node")
    sizes = 100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n")
    links = _confirmed(stars.where(sizes).select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct(), docs, width, percent)
    members = buckets.join(components(links), "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("class"))
    classes = components(links.unionByName(_links_between_classes(members, nodes, docs, width, percent)))
    named = nodes.select("content", "node").join(classes, "node", "left")
    named = named.select("content", F.coalesce("component", "node").alias("component"))
    joined = signed.join(named, "content", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return joined.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), kept.alias("kept")
    )


def _links_between_classes(members: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the classes of band-mates wherever any pair of them is similar enough.

    Band-mates meet in blocks with their full shingle sets.  A pair is compared
    in the first band it shares, if it is not joined yet and the sketches allow
    the similarity, so a block returns fewer links than it has members.
    """
    spread = members.groupBy("band").agg(F.count("*").alias("members"), F.min("class").alias("low"), F.max("class").alias("high"))
    spread = spread.where("low < high").select("band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    members = written(members.join(spread, "band"), "open-bands")
    wanted = written(members.select("node").distinct(), "open-nodes")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(wanted, wanted.count()), "node", "left_semi")

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, width).tobytes())

    sets = texts.dropDuplicates(["node"]).select("node", full_set("text").alias("set"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(nodes.select("node", "signature"), "node").join(sets, "node").withColumn("own", own).withColumn("other", other)
    mates = placed.groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("node").alias("node"),
        F.collect_list("class").alias("classes"),
        F.collect_list("set").alias("sets"),
        F.collect_list("signature.sketch").alias("sketch"),
        F.flatten(F.collect_list("signature.bands")).alias("bands"),
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [link for row in frame.itertuples(index=False) for link in _joining_links(row, percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        give_back_memory()

    return written(mates.drop("i", "j").mapInPandas(compare, "a long, b long"), "class-links")


def _joining_links(mates, percent: int) -> list[tuple[int, int]]:
    """Similar pairs of one block, each of which joins two classes."""
    n = len(mates.node)
    sketches = np.frombuffer(b"".join(mates.sketch), np.uint8).reshape(n, -1)
    bands = mates.bands.reshape(n, -1)
    sets = [np.frombuffer(x, np.uint64) for x in mates.sets]
    sizes, classes, links = np.array([len(x) for x in sets]), mates.classes.copy(), []
    for k in range(n - 1):
        rest = np.arange(k + 1, n)
        rest = rest[
            (classes[rest] != classes[k]) & (100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k]))
        ]
        rest = rest[(sketches[rest] == sketches[k]).mean(axis=1) >= SKETCH_SHARE]
        shared = bands[rest] == bands[k]
        for at in rest[bands[k][shared.argmax(axis=1)] == mates.band]:
            if classes[at] != classes[k]:
                common = len(np.intersect1d(sets[at], sets[k], assume_unique=True))
                if 100 * common >= percent * (sizes[at] + sizes[k] - common):
                    links.append((int(mates.node[k]), int(mates.node[at])))
                    classes[classes == classes[at]] = classes[k]
    return links


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document on pairs of words, at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
