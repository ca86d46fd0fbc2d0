"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.language import UNKNOWN, identify, learn
from turnaround.llm.mixing import mixed
from turnaround.llm.near_duplicates import near_duplicates
from turnaround.llm.packing import pack
from turnaround.llm.secret_scan import redact, train
from turnaround.llm.tokenizer import tokenizer_file
from turnaround.scratch import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with it as their lang; a text that is null or has no letter goes."""
    found = identify(docs, learn(docs)).where(f"lang_pred != '{UNKNOWN}'")
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest ID of every near-duplicate class; equal rows are one document."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct().withColumnRenamed("doc_id", "_kept")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return redact(docs, train(docs)).withColumn("n_chars", n_chars)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each source by its target weight; some documents repeat, some wait."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of one length."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
