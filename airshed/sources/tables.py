"""Readers for a folder of Parquet input tables and the derived views that jobs use as input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.catalog import Catalog
from airshed.functions.units import Unit
from airshed.operators.conversion import concentrations
from airshed.operators.geography import GRAPHS, neighborhood_members
from airshed.operators.objectives import get_first_objectives
from airshed.operators.readings import to_readings
from airshed.operators.selection import filter_parameters
from airshed.periods import Period
from airshed.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Input tables stored at ``<folder>/<name>.parquet``, each either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int | None = 2**36) -> DataFrame:
        """Stream the table's files as they arrive. ``bytes_per_batch=None`` reads all available files in one batch."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def catalog(self) -> Catalog:
        return Catalog(self.read("pollutants"), self.read("unit_labels"))

    def readings(self, period: Period) -> DataFrame:
        return to_readings(self.read(f"{period}_obs"), period)

    def all_readings(self) -> DataFrame:
        return self.readings(Period.HOURLY).unionByName(self.readings(Period.DAILY))

    def arriving_readings(self, period: Period) -> DataFrame:
        return to_readings(self.stream(f"{period}_obs"), period)

    def concentrations(
        self, period: Period, *parameters: str, unit: Unit = Unit.UG_M3
    ) -> DataFrame:
        """Return valid readings for the given parameters (default: all in the catalog), converted to ``unit``."""
        readings = self.readings(period)
        filtered = filter_parameters(readings, parameters) if parameters else readings
        return concentrations(filtered, self.catalog(), unit)

    def objectives(self) -> DataFrame:
        return get_first_objectives(self.read("monitor_lines"))

    def neighborhoods(self, graphs: Sequence[str] = GRAPHS) -> DataFrame:
        return neighborhood_members(
            self.read("state_codes"), self.read("adjacency_lines"), graphs
        )
