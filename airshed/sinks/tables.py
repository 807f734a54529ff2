"""Parquet tables that jobs update incrementally by append, upsert or partition overwrite.

Writes with a streaming batch ID are idempotent: a replayed batch is skipped, and the method returns whether this
call applied the write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.files import StoragePath
from airshed.operators.joins import broadcast_if_small
from airshed.sinks.commits import CommitLog

# Estimated cost of opening a commit, expressed as bytes scanned.
_FILE_OPEN_COST_BYTES = 2**20
CHANGES_PER_SNAPSHOT = 8


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._commits = CommitLog(spark, folder)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        return _commit_once(self._commits, df, batch_id)

    def read(self) -> DataFrame:
        return self._commits.read(self._commits.done().values(), self._schema).drop(
            "commit"
        )


class KeyedTable:
    """A merge-on-read table with one row per ``key``, for small, frequent upserts. Key columns must not be null.

    Each commit writes only the changed rows, and reads select the latest version of each key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ):
        self._changes = CommitLog(spark, f"{folder}/changes")
        self._snapshots = CommitLog(spark, f"{folder}/snapshots")
        self._columns, self._key = schema.names, list(key)
        self._stored = f"{schema.toNullable().toDDL()}, is_deleted boolean"

    def merge(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete: DataFrame | None = None,
    ) -> bool:
        """Upsert ``df``, deleting any keys that are listed in ``delete`` or flagged with ``is_deleted``."""
        if delete is not None:
            tombstones = delete.select(*self._key, F.lit(True).alias("is_deleted"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return _commit_once(self._changes, df, batch_id)

    def change(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self._present(
            self._changes.read([self._changes.done()[batch_id]], self._stored)
        )

    def read(self) -> DataFrame:
        snapshots = self._snapshots.done()
        changes = self._changes.done()
        if snapshots:
            base_number = max(snapshots)
            df = self._snapshots.read([snapshots[base_number]], self._stored)
        else:
            base_number = min(changes, default=0)
            df = self._changes.read(list(changes.values())[:1], self._stored)
        if paths := [path for number, path in changes.items() if number > base_number]:
            updates = self._changes.read(paths, self._stored)
            latest_commits = updates.groupBy(self._key).agg(
                F.max("commit").alias("newest")
            )
            versions = df.unionByName(updates).join(
                broadcast_if_small(latest_commits), self._key, "left"
            )
            df = versions.filter("newest IS NULL OR newest = `commit`")
        return self._present(df)

    def compact(self) -> None:
        """Write a snapshot sorted by key, so that reads no longer need to merge the existing changes."""
        if pending := self._pending():
            with self._snapshots.new(max(pending)) as folder:
                self.read().sort(self._key).write.parquet(folder)

    def compact_if_due(self) -> None:
        """Compact when enough changes are pending and their total read cost reaches that of the latest snapshot.

        Regardless of the number of batches, this limits read amplification to about 2x, and snapshots cost no more
        than the changes they replace.
        """
        pending = self._pending()
        snapshot = self._snapshots.latest()
        if len(pending) >= CHANGES_PER_SNAPSHOT:
            if snapshot is None or sum(
                map(self._reading_cost, pending.values())
            ) >= self._reading_cost(snapshot):
                self.compact()

    def _pending(self) -> dict[int, str]:
        snapshot_number = max(self._snapshots.done(), default=-1)
        return {
            number: path
            for number, path in self._changes.done().items()
            if number > snapshot_number
        }

    def _reading_cost(self, path: str) -> int:
        return StoragePath(self._changes.spark, path).size() + _FILE_OPEN_COST_BYTES

    def _present(self, versions: DataFrame) -> DataFrame:
        return versions.filter("is_deleted IS NOT TRUE").select(self._columns)


class PartitionedTable:
    """A table for bulk updates. Writes overwrite whole partitions, so reads are plain scans."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, partition: str
    ):
        self._commits = CommitLog(spark, folder)
        self._schema = schema
        self._partition = partition

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        with self._commits.new() as folder:
            df.hint("rebalance", self._partition).write.partitionBy(
                self._partition
            ).parquet(folder)

    def read(self) -> DataFrame:
        latest_partition_paths = {
            name: f"{commit_path}/{name}"
            for commit_path in self._commits.done().values()
            for name in StoragePath(self._commits.spark, commit_path).names()
            if name.startswith(f"{self._partition}=")
        }
        return self._commits.read(latest_partition_paths.values(), self._schema).drop(
            "commit"
        )


def _commit_once(commits: CommitLog, df: DataFrame, number: int | None) -> bool:
    if number in commits.done():
        return False
    with commits.new(number) as folder:
        df.write.parquet(folder)
    return True
