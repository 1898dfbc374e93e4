"""Shared helpers of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A parquet file stream of ``path`` (a folder of arriving files or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start(stream: DataFrame, handler, checkpoint: str, name: str, every: str | None = None) -> StreamingQuery:
    """Hand the stream to ``handler`` batch by batch: what is available now, or, with an
    interval, whatever arrives until the query is stopped.

    A later start with the same checkpoint resumes after the last committed batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def finish(query: StreamingQuery) -> None:
    """Wait until a query has caught up; its failure is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
