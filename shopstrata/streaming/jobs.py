"""Shared infrastructure for streaming jobs: a landing folder source and checkpointing.

Spark replays the last micro-batch after a restart. Every job therefore writes idempotently, by key or by batch ID, so
a replay neither loses nor duplicates rows. No job uses a watermark, because late sales data must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shopstrata.schema import Schema, to_ddl

FILES_PER_BATCH = 1000
POLL_SECONDS = 1


def landing_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder using an explicit schema."""
    return (
        landing_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(folder)
    )


class Sink(NamedTuple):
    """A streaming DataFrame and the ``foreachBatch`` callback that writes its new or changed rows."""

    rows: DataFrame
    write: Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoints in one folder and resume from it on restart."""

    def __init__(self, spark: SparkSession, folder: str, input_schema: Schema):
        self.spark = spark
        self.folder = folder
        self.arriving = input_schema

    def source(
        self, landing_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a landing folder as the input stream. The job also accepts any other stream with the same schema."""
        return read_landing(self.spark, landing_path, self.arriving, files_per_batch)

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        """Return the job's sinks for the stream, keyed by checkpoint name."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query per sink, triggered at an interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            sink.rows.writeStream.outputMode("update")
            .foreachBatch(sink.write)
            .option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, sink in self.sinks(stream).items()
        ]

    def follow(self, stream: DataFrame, trigger_interval: str | None) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped."""
        queries = self.start(stream, trigger_interval)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until done."""
        self.follow(stream, None)
