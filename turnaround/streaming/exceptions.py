"""Continuous tenancy-overlaps-void exceptions.

Tenancy rows are read as a stream of files appended to a folder; voids,
properties and rules are static tables.  Each micro-batch is staged exactly
like the batch job and joined to the static void intervals (a stream-static
join), and its exceptions are appended to a Parquet table.  The file sink and
the checkpoint together give exactly-once output: a stopped query resumes
from its last committed batch, so no exception is lost or written twice, and
after the whole source has been read the table equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnaround.plans.model import VacancyModel
from turnaround.sources import registers as reg
from turnaround.sources.tables import is_file


def tenancy_stream(spark: SparkSession, register: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The files of a tenancy register as a stream, oldest first; the register is one file or a folder of them."""
    reader = (
        spark.readStream.schema(reg.TENANCY.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
    )
    if not is_file(spark, register):
        return reader.parquet(register)
    folder, _, name = register.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_exception_stream(
    model: VacancyModel,
    tenancies: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the exceptions of streamed tenancy rows to ``sink_path``."""
    staged = reg.stage_tenancies(tenancies, model.offsets.tenancy_source_date_offset)
    exceptions = model.exceptions_for(staged)
    writer = (
        exceptions.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)


def run_exception_stream(model: VacancyModel, tenancies: DataFrame, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Process everything available, then return the accumulated exception table."""
    query = start_exception_stream(model, tenancies, sink_path, checkpoint_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return model.spark.read.parquet(sink_path)
