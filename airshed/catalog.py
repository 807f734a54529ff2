"""Catalog of the pollutants and units supported by unit conversion."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OZONE = "44201"
PM10 = "81102"
PM25_FILTER = "88101"
PM25_CONTINUOUS = "88502"
PM25_RAW = "88501"


@dataclass(frozen=True)
class Catalog:
    """Lookup tables that follow ``schemas.POLLUTANTS_SCHEMA`` and ``schemas.UNIT_LABELS_SCHEMA``."""

    pollutants: DataFrame
    units: DataFrame

    def gases(self) -> Self:
        """Return a catalog restricted to pollutants that can be expressed in volume units."""
        return replace(
            self, pollutants=self.pollutants.filter(F.col("k_factor").isNotNull())
        )

    def parameters(self) -> list[str]:
        """Return the catalog's sorted parameter codes, for use in pushdown filters."""
        return sorted(
            row.parameter_code
            for row in self.pollutants.select("parameter_code").collect()
        )

    def require(self, parameter_codes: Iterable[str]) -> None:
        """Raise ``ValueError`` for parameter codes missing from the catalog, even if no reading uses them."""
        requested = set(parameter_codes)
        matched_df = self.pollutants.select("parameter_code").filter(
            F.col("parameter_code").isin(requested)
        )
        if missing := requested - {row.parameter_code for row in matched_df.collect()}:
            raise ValueError(
                f"Parameters missing from the pollutant catalog: {sorted(missing)}"
            )
