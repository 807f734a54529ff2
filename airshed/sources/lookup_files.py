"""State and adjacency lookups, read from user-supplied files with a fallback to the defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.geography import GRAPHS
from airshed.sources import us_defaults
from airshed.sources.text_files import renumber_lines, read_adjacency, read_states


@dataclass(frozen=True)
class LookupFiles:
    """Optional overrides for the default lookups: a CSV file of states and an adjacency list file per graph."""

    state_file: str | None = None
    neighbor_files: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_graphs := set(self.neighbor_files) - set(GRAPHS):
            raise ValueError(
                f"The neighbour lists are {GRAPHS}, got {sorted(unknown_graphs)}"
            )

    def states(self, spark: SparkSession) -> DataFrame:
        return (
            read_states(spark, self.state_file)
            if self.state_file
            else us_defaults.states(spark)
        )

    def adjacency_lines(self, spark: SparkSession) -> DataFrame:
        defaults = us_defaults.adjacency_lines(spark).filter(
            ~F.col("graph_name").isin(list(self.neighbor_files))
        )
        custom = [
            renumber_lines(read_adjacency(spark, path, graph))
            for graph, path in self.neighbor_files.items()
        ]
        return (
            renumber_lines(
                reduce(DataFrame.unionByName, custom, defaults), "graph_name"
            )
            if custom
            else defaults
        )
