"""Shared infrastructure for streaming jobs: checkpointing, state store configuration and query execution."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.session import use_default_settings
from airshed.sinks.tables import AppendTable, KeyedTable

# Late data is never dropped, so state is unbounded and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOutput:
    """An unstarted streaming query and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def aggregate_with_new_flag(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, adding an ``is_new`` flag for keys first seen in the current batch.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregate combines them map-side.
    """
    # In a streaming query this is the batch timestamp, which is stable across replays.
    timestamped = df.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*key).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new"), *aggregates
    )


def build_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its ID.

    ``write_batch`` must return False when it skips a replayed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Force evaluation, since the streaming state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return df.writeStream.foreachBatch(process_batch)


def build_append_output(df: DataFrame, folder: str) -> StreamOutput:
    """Build an output that appends each row of a stream to a table exactly once."""
    table = AppendTable(df.sparkSession, folder, df.schema)
    return StreamOutput(build_batch_writer(df, table.append), table.read)


def build_upsert_output(
    agg_df: DataFrame, folder: str, key: Sequence[str]
) -> StreamOutput:
    """Build an output that upserts a streaming aggregate into a table, writing only the rows each batch changed."""
    table = KeyedTable(agg_df.sparkSession, folder, agg_df.schema, key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> bool:
        applied = table.merge(batch_df, batch_id)
        table.compact_if_due()
        return applied

    return StreamOutput(
        build_batch_writer(agg_df, upsert_batch).outputMode("update"), table.read
    )


@dataclass(frozen=True)
class StreamJob:
    """A group of named streaming outputs, the first of which is the job's result.

    A job recreated with the same ``folder`` resumes from its checkpoints without data loss or duplicates.
    """

    spark: SparkSession
    folder: str
    outputs: Mapping[str, StreamOutput]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start all queries with the given trigger, for example ``processingTime="10 minutes"``."""
        # Each query copies the session configuration when it starts.
        with use_default_settings(self.spark, _STATE_SETTINGS):
            return [
                output.writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, output in self.outputs.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self, name: str | None = None) -> DataFrame:
        return self.outputs[name or next(iter(self.outputs))].read()
