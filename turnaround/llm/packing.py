"""Packing documents into token sequences of one length: concatenate and cut."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.tokenizer import encoder, read_tokenizer, slices, tokenizer_file
from turnaround.scratch import written

WINDOW = 4096
END_ID = 2
IDS_SCHEMA = "doc_id long, file string, block long, part int, stretch int, before long, tokens long, ids binary"


def with_source_block(docs: DataFrame) -> DataFrame:
    """Add the file and the block start each row is read from; no file ("") where rows were sorted or dealt anew since."""
    try:
        return docs.select(F.col("doc_id").cast("long"), "text", F.input_file_name().alias("file"), F.input_file_block_start().alias("block"))
    except AnalysisException as error:
        # Joined rows have no single file.
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return docs.select(F.col("doc_id").cast("long"), "text", F.lit("").alias("file"), F.lit(-1).cast("long").alias("block"))


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Little-endian 32-bit ids of each text, closed by ``end_id``, with the tokens before it in its part.

    A part is what one task reads; a stretch of it comes from one block of a file.
    """
    content, version = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = encoder(content, version), TaskContext.get().partitionId(), 0
        stretch, source = -1, None
        for batch in batches:
            at, stretches = 0, []
            for row in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), strict=True):
                if row != source:
                    stretch, source = stretch + 1, row
                stretches.append(stretch)
            for texts in slices(batch["text"]):
                ids = words.encode(texts, end_id)
                tokens = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(tokens) - tokens
                before += int(tokens.sum())
                columns = [
                    *(batch[name].slice(at, len(texts)) for name in ("doc_id", "file", "block")),
                    pa.array(np.full(len(texts), part, np.int32)),
                    pa.array(stretches[at : at + len(texts)], pa.int32()),
                    pa.array(starts),
                    pa.array(tokens),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "block", "part", "stretch", "before", "tokens", "ids"])
                at += len(texts)
        words.release()

    return with_source_block(docs).mapInArrow(encode, IDS_SCHEMA)


def in_file_order(stretch: Row) -> tuple:
    """Sort key: file names with their numbers by value, then blocks; without a file, the number of the part."""
    name = [int(x) if i % 2 else x for i, x in enumerate(re.split(r"([0-9]+)", stretch.file))]
    return name, stretch.block, stretch.part, stretch.stretch


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut the concatenation of all documents' tokens into sequences of ``window`` ids.

    Documents read from files keep the order of the files' names and of the rows
    in them, whichever task reads them; others keep that of their partitions.
    The first pass writes the ids with running totals inside each part; the
    totals (one row per block of a file) give every document its place in the
    whole, and the second pass cuts there.  A document that crosses a boundary
    has a piece on either side; only the last sequence can be short.  Returns
    doc_id, start (in the document), length, doc_tokens, sequence_id, offset
    (in the sequence) and ids (little-endian 32-bit).  Null and empty texts are
    the closing id alone; repeated documents are packed as often as they occur.
    """
    spark = docs.sparkSession
    whole = written(tokenised(docs, tokenizer_path, end_id), "token-ids")
    totals = whole.groupBy("part", "stretch").agg(
        F.first("file").alias("file"), F.first("block").alias("block"), F.min("before").alias("before"), F.sum("tokens").alias("tokens")
    )
    totals = sorted(totals.collect(), key=in_file_order)
    firsts = accumulate((row.tokens for row in totals), initial=0)
    offsets = spark.createDataFrame(
        [(row.part, row.stretch, first - row.before) for row, first in zip(totals, firsts)], "part int, stretch int, shift long"
    )
    placed = whole.join(F.broadcast(offsets), ["part", "stretch"]).withColumn("at", F.col("shift") + F.col("before"))
    pieces = placed.select(
        "*", F.explode(F.expr(f"sequence(at div {window}, (at + tokens - 1) div {window})")).alias("sequence_id")
    )
    cut = F.col("sequence_id") * window - F.col("at")
    pieces = pieces.withColumn("start", F.greatest(cut, F.lit(0))).withColumn(
        "length", F.least(cut + window, F.col("tokens")) - F.col("start")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("start") - cut).alias("offset"),
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
