"""Lines that many documents share, found through levelled sorted runs of line digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.scratch import scratch_path, small_side, written
from turnaround.sources.tables import complete_folders, remove_folder

MIN_DOCUMENTS = 3
MIN_CHARACTERS = 20
# As many runs of one size are merged into a larger one.
FAN_IN = 3
# Documents given at once are added in as many batches, newest first.
BATCHES = 4
# A line with more than this share of all rows is joined by broadcast; so there are at most as many of them.
FREQUENT = 100_000

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN_SCHEMA = "digest binary, documents long, last_id long"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def line_digests(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """One row for each line of enough characters: doc_id, version (of its text), place and the digest of its key."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_characters).select("doc_id", "version", "place", F.unhex(F.md5("key")).alias("digest"))


class LineRuns:
    """How many documents hold each line, and the last of them, kept in a folder for batches to come.

    A run is a table of line digests, bucketed and sorted by digest, of one
    batch or of several merged ones; its folder is named for the first and the
    last of them.  When ``FAN_IN`` runs of one size have gathered they are merged
    into one of the next level, so a line lies in few runs however many batches
    there were.  A run inside a wider one no longer counts, so a stop between
    writing the wider one and removing its parts does no harm.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.min_documents = spark, folder.rstrip("/"), min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.tables: dict[str, str] = {}
        self.own: set[str] = set()

    def runs(self) -> list[tuple[int, int, int]]:
        """First batch, last batch and number of buckets of each run that counts, oldest first."""
        found = [tuple(map(int, name.split("-"))) for name in complete_folders(self.spark, self.folder)]
        return sorted(r for r in found if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in found))

    def _table(self, run: tuple[int, int, int]) -> str:
        """The catalog's name for a run; the catalog tells Spark that it is bucketed and sorted."""
        name = "-".join(map(str, run))
        if name not in self.tables:
            self.tables[name] = f"line_run_{uuid.uuid4().hex}"
            self.spark.sql(
                f"CREATE TABLE {self.tables[name]} ({RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {run[2]} BUCKETS LOCATION '{self.folder}/{name}'"
            )
        return self.tables[name]

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        run = (first, last, self.buckets)
        rows.repartition(self.buckets, "digest").write.insertInto(self._table(run), overwrite=True)
        self.own.add("-".join(map(str, run)))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents' lines (digest, doc_id) that no earlier batch has.

        Lines that a run already knows from enough documents, one of them at
        least as late as the batch's, can change nothing any more: a merge
        anti-join leaves them out.  Rows without a doc_id belong to no document.
        """
        new = lines.where("doc_id is not null").groupBy("digest").agg(
            F.count_distinct("doc_id").alias("documents"), F.max("doc_id").cast("long").alias("last_id")
        )
        runs = self.runs()
        for run in runs:
            known = self.spark.table(self._table(run)).where(F.col("documents") >= self.min_documents)
            same = (new["digest"] == known["digest"]) & (known["last_id"] >= new["last_id"])
            new = new.join(known, same, "left_anti")
        batch = runs[-1][1] + 1 if runs else 0
        self._write(new, batch, batch)
        self._compact()

    def _compact(self) -> None:
        while len(last := self.runs()[-FAN_IN:]) == FAN_IN and len({end - start for start, end, _ in last}) == 1:
            self._write(self._merged(last), last[0][0], last[-1][1])
            for run in last:
                if (name := "-".join(map(str, run))) in self.own:
                    self.spark.sql(f"DROP TABLE {self.tables.pop(name)}")
                    remove_folder(self.spark, f"{self.folder}/{name}")

    def _merged(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        rows = self.spark.createDataFrame([], RUN_SCHEMA)
        for run in runs:
            rows = rows.unionByName(self.spark.table(self._table(run)))
        return rows.groupBy("digest").agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def repeated(self) -> DataFrame:
        """Lines that enough documents hold: digest, documents (at least so many) and last_id, the largest doc_id."""
        return self._merged(self.runs()).where(F.col("documents") >= self.min_documents)

    def close(self) -> None:
        """Take the runs out of the catalog; their folders stay for the next batch."""
        for table in self.tables.values():
            self.spark.sql(f"DROP TABLE {table}")
        self.tables = {}


def without_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS, folder: str | None = None
) -> DataFrame:
    """Keep a line that ``min_documents`` documents share only in the one with the largest doc_id.

    Lines are equal if they differ only in A-Z's case and in blanks at their
    ends; shorter ones than ``min_characters`` always stay.  ``folder`` keeps the
    runs, so that a later call with new documents knows the lines of these.
    Returns doc_id, n_lines, n_dropped and kept (the lines left, joined by line
    feeds) for each input row.  A null text is one empty line.  Repeated rows, or
    other texts of one doc_id, are one document; a row without a doc_id counts
    for no document and loses what the others share.
    """
    spark = docs.sparkSession
    lines = written(line_digests(docs, min_characters), "line-digests")
    bounds = lines.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(BATCHES - 1, 0, -1)])).first()[0] or []
    runs = LineRuns(spark, folder or scratch_path(spark, "line-runs"), min_documents)
    for above, below in zip([*bounds, None], [None, *bounds], strict=True):
        batch = lines if above is None else lines.where(F.col("doc_id") > above)
        runs.add(batch if below is None else batch.where(F.col("doc_id") <= below))
    repeated = written(runs.repeated(), "repeated-lines")
    runs.close()
    dropped = written(_dropped(lines, repeated), "dropped-lines")
    places = dropped.groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).agg(F.collect_list("place").alias("_places"))
    split = docs.select("doc_id", F.xxhash64("text").alias("_own"), F.split(F.coalesce("text", F.lit("")), "\n").alias("_lines"))
    same = split["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.col("_own") == F.col("_version"))
    joined = split.join(small_side(places, dropped.count()), same, "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_places")
    return joined.select(
        "doc_id",
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("_places").isNull(), F.col("_lines")).otherwise(F.transform(left, lambda i: F.get("_lines", i))), "\n").alias("kept"),
    )


def _dropped(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Where a repeated line is not in its last document; frequent lines are not dealt by digest, as others are."""
    often = F.col("documents") * FREQUENT > lines.count()
    last = repeated.select("digest", "last_id")
    elsewhere = "doc_id is distinct from last_id"
    frequent = F.broadcast(last.where(often))
    rest = lines.join(frequent, "digest", "left_anti").join(last.where(~often), "digest")
    return lines.join(frequent, "digest").unionByName(rest).where(elsewhere).select("doc_id", "version", "place")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many of them others repeat later, and a digest of what is left."""
    rows = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
