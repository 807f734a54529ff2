"""Streaming ingestion of archives."""

from pyspark.sql import DataFrame

from airshed.sinks.observation_store import ObservationStore
from airshed.streaming.job import StreamOutput, StreamJob


def ingest_job(archives: DataFrame, store: ObservationStore, folder: str) -> StreamJob:
    """Build a job that loads each archive path in the stream once. Its result is the store's load ``report``.

    The checkpoint tracks which files have been read. The store's own ledger makes batch replays idempotent and skips
    paths already loaded by earlier micro-batches or batch jobs.
    """
    writer = archives.writeStream.foreachBatch(lambda batch_df, _: store.load(batch_df))
    return StreamJob(
        archives.sparkSession,
        folder,
        {"report": StreamOutput(writer, store.load_report)},
    )
