"""An append-only log of numbered, immutable commit directories that become visible only when complete.

Every persistent output is stored as a commit log. A failed job leaves an uncommitted directory that readers ignore,
a rerun adds a new one, and nothing is ever overwritten or deleted. Each log supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from airshed.files import StoragePath
from airshed.session import create_empty_df

_PREFIX, _DONE = "commit=", ".done"


@dataclass(frozen=True)
class CommitLog:
    """Tracks ``commit=<number>-<attempt>`` directories, each committed by a ``_<number>-<attempt>.done`` marker file."""

    spark: SparkSession
    folder: str

    def done(self) -> dict[int, str]:
        """Return the paths of completed commits, keyed by commit number in ascending order."""
        markers = sorted(
            name
            for name in StoragePath(self.spark, self.folder).names()
            if name.endswith(_DONE)
        )
        commit_ids = [
            marker.removeprefix("_").removesuffix(_DONE) for marker in markers
        ]
        return {
            int(commit_id.split("-")[0]): f"{self.folder}/{_PREFIX}{commit_id}"
            for commit_id in commit_ids
        }

    def latest(self) -> str | None:
        return next(reversed(self.done().values()), None)

    @contextmanager
    def new(self, number: int | None = None) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without an error."""
        number = max(self.done(), default=-1) + 1 if number is None else number
        commit_id = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{_PREFIX}{commit_id}"
        if number in self.done():
            raise RuntimeError(
                f"Another writer has made commit {number} in {self.folder}"
            )
        StoragePath(self.spark, f"{self.folder}/_{commit_id}{_DONE}").touch()

    def read(self, paths: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read Parquet data from ``paths`` within commit directories, including the ``commit`` partition column."""
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_schema = StructType([*data_schema, StructField("commit", StringType())])
        if not (paths := list(paths)):
            return create_empty_df(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .select(read_schema.names)
        )
