"""Shared streaming utilities: the file source and the job lifecycle."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ritornello.schema import TableSpec
from ritornello.sources.files import escape_glob
from ritornello.sources.tables import read_export
from ritornello.streaming.tables import RunningTable


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream."""

    interval: str | None = None
    """Trigger interval, such as `5 minutes`. If unset, process all available files and stop."""
    files_per_batch: int = 2000


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: RunningTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, compact the table to one row per key, and return its contents."""
        self.query.awaitTermination()
        self.table.compact()
        return self.table.read()


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, options: Pace
) -> DataFrame:
    """Read the export `NAME.parquet`, a single file or a growing directory, as a stream with its declared schema."""
    validated_schema = read_export(spark, data_dir, spec).schema
    reader = spark.readStream.schema(validated_schema).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{spec.name}.parquet}}")


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    table: RunningTable,
    options: Pace,
) -> StreamJob:
    """Start or resume a stream. The checkpoint is stored with the output table so the two cannot be mismatched."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.stored.path}/_progress"
    )
    return StreamJob(writer.foreachBatch(on_batch).trigger(**trigger).start(), table)
