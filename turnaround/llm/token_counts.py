"""Token counts of documents through a cache keyed by content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.tokenizer import encoder, read_tokenizer, slices, tokenizer_file
from turnaround.scratch import scratch_path, small_side, written
from turnaround.sources.tables import path_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
TOKEN_LIMIT = 2048


def content_digest(text: Column, by_word: bool) -> Column:
    """Digest of the content as the tokenizer sees it: white space runs are equal if it drops them."""
    text = F.coalesce(text, F.lit(""))
    if by_word:
        text = F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))
    return F.unhex(F.sha2(text, 256))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Number of tokens of each text (doc_id, n_bytes, n_tokens), one row per input row.

    ``cache_path`` holds counts of earlier runs and gets those that this run
    adds.  Each distinct content missing there is encoded once.  A null text
    counts as empty (0 bytes); rows repeated or without a doc_id are kept.
    """
    spark = docs.sparkSession
    content, version = read_tokenizer(tokenizer_path)
    by_word = encoder(content, version).by_word
    texts = docs.select("doc_id", "text", content_digest(F.col("text"), by_word).alias("digest"))
    keys = written(
        texts.select("doc_id", "digest", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")),
        "text-digests",
    )
    misses = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    if path_exists(spark, cache_path):
        misses = misses.join(_cached(spark, cache_path, version), "digest", "left_anti")
    misses = written(misses, "uncounted-texts")
    first = small_side(misses.select("first_id", F.col("digest").alias("first_digest")), misses.count())
    distinct = texts.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(content, version)
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                counts = pa.array(words.counts(part), pa.int64())
                names = pa.array([version] * len(part))
                yield pa.record_batch([batch["digest"].slice(at, len(part)), names, counts], ["digest", "tokenizer", "n_tokens"])
                at += len(part)
        words.release()

    distinct.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keys.join(_cached(spark, cache_path, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def _cached(spark: SparkSession, path: str, version: str) -> DataFrame:
    rows = spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
