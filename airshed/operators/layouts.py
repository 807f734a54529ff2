"""The EXT, AMET and STOK export layouts: how readings are aggregated and which fields are written.

Each builder takes accepted readings and ``outputs``, the columns that identify an output. These are always
grouping keys, so one plan can process many pollutants and years without mixing them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.times import calendar_parts, interval_end
from airshed.operators.joins import broadcast_if_small
from airshed.operators.readings import MONITOR, POSITION
from airshed.operators.sites import select_site_positions, site_locations
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.tasks import repartition_if_marked

Builder = Callable[[DataFrame, Sequence[str]], DataFrame]

# These are never null in accepted readings, and a null check would parse the timestamp again.
_PARSED_TIMES = ("dateon", "obs_date", "hour")


def has_keys(keys: Sequence[str]) -> Column:
    """Build a predicate that is true when all grouping ``keys`` of an accepted reading are non-null."""
    return F.expr(
        " AND ".join(f"{key} IS NOT NULL" for key in keys if key not in _PARSED_TIMES)
        or "true"
    )


def mean_by(
    readings: DataFrame, outputs: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Average ``value`` by ``outputs`` and ``keys``.

    Rows with a null key are dropped. Groups with only null values are kept with a null mean. Pre-aggregated rows
    are weighted by ``n_averaged``; otherwise all rows have equal weight.
    """
    mean = (
        "try_divide(sum(value * n_averaged), sum(n_averaged))"
        if "n_averaged" in readings.columns
        else "avg(value)"
    )
    # A stationary monitor has at most one mean per time interval, but a mobile monitor has no such bound.
    partition_keys = [*outputs, *MONITOR, *(key for key in keys if key in POSITION)]
    valid_readings = repartition_if_marked(
        readings.filter(has_keys(keys)), partition_keys
    )
    return valid_readings.groupBy(*outputs, *keys).agg(F.expr(mean).alias("value"))


def ext_means(readings: DataFrame, outputs: Sequence[str]) -> DataFrame:
    """Compute the mean per site and interval across all of the site's instruments and positions."""
    means = mean_by(readings, outputs, ("site_id", "dateon"))
    return means.withColumn(
        "dateoff", interval_end(F.col("dateon"), F.col("time_average"))
    )


def amet_values(
    readings: DataFrame, outputs: Sequence[str], legacy: bool = False
) -> DataFrame:
    """Compute the mean per position and interval, merging co-located sites.

    ``legacy`` ends daily intervals at 00:59 to match earlier exports.
    """
    period = F.lit(Period.HOURLY) if legacy else F.col("time_average")
    return mean_by(readings, outputs, (*POSITION, "dateon")).withColumns(
        {
            "dateoff": interval_end(F.col("dateon"), period),
            "poll": F.col("pollutant"),
            "units": F.col("unit"),
            "qa": F.lit("NA"),
        }
    )


def stok_means(
    readings: DataFrame, outputs: Sequence[str], legacy: bool = False
) -> DataFrame:
    """Compute the mean per site and calendar hour, using one canonical position per site and output.

    ``legacy`` aggregates each of a site's positions separately to match earlier exports.
    """
    with_coords = readings.dropna(subset=list(POSITION))
    group_keys = ("site_id", "obs_date", "hour")
    if legacy:
        means = mean_by(with_coords, outputs, (*group_keys, *POSITION))
    else:
        # Joining after aggregation needs no salting, since each site has at most one row per hour.
        positions = materialize(
            select_site_positions(with_coords, within=outputs), "positions"
        )
        means = mean_by(with_coords, outputs, group_keys).join(
            broadcast_if_small(positions), [*outputs, "site_id"]
        )
    return means.withColumns(calendar_parts(F.col("obs_date")))


@dataclass(frozen=True)
class Layout:
    """An export file format. ``header`` names all fields except the last, which is named after the pollutant.

    ``file_name`` is a format string that takes an output's label, year and period.
    """

    name: str
    file_name: str
    build: Builder
    fields: str
    order: tuple[str, ...]
    header: tuple[str, ...] = ()
    time_format: str = "yyyy-MM-dd HH:mm:ss"
    legacy_build: Builder | None = None

    @property
    def field_names(self) -> list[str]:
        return [field.split()[0] for field in self.fields.split(",")]

    @property
    def needs_objectives(self) -> bool:
        return "monitor_objective" in self.field_names

    def lines(
        self, readings: DataFrame, outputs: Sequence[str], legacy: bool = False
    ) -> DataFrame:
        build = self.legacy_build if legacy and self.legacy_build else self.build
        return build(readings, outputs)


_LOCATION = "site_id string, longitude double, latitude double"
_BY_OBJECTIVE = ("site_id", *POSITION, "dateon", "monitor_objective")
_BY_INSTRUMENT = ("site_id", *POSITION, "dateon", "poc")

EXT = Layout(
    "ext",
    "%1$s_%2$d_%3$s.csv",
    ext_means,
    fields="site_id string, dateon timestamp_ntz, dateoff timestamp_ntz, value double",
    order=("site_id", "dateon"),
    header=("site_id", "dateon", "dateoff"),
)
EXT_OBJECTIVE = Layout(
    "ext_objective",
    "%1$s_%2$d_%3$s_objective.csv",
    partial(mean_by, keys=_BY_OBJECTIVE),
    fields=f"{_LOCATION}, dateon timestamp_ntz, monitor_objective string, value double",
    order=_BY_OBJECTIVE,
    header=("site_id", "Longitude", "Latitude", "dateon", "Monitor Objective"),
)
EXT_INSTRUMENT = Layout(
    "ext_instrument",
    "%1$s_%2$d_%3$s_instrument.csv",
    partial(mean_by, keys=_BY_INSTRUMENT),
    fields=f"{_LOCATION}, dateon timestamp_ntz, poc int, value double",
    order=_BY_INSTRUMENT,
    header=("site_id", "Longitude", "Latitude", "dateon", "POC"),
)
AMET_VALUES = Layout(
    "amet_values",
    "%1$s_%2$d_%3$s_vals.csv",
    amet_values,
    fields="longitude double, latitude double, dateon string, dateoff string, "
    "poll string, units string, value double, qa string",
    order=(*POSITION, "dateon"),
    time_format="MM/dd/yyyy HH:mm",
    legacy_build=partial(amet_values, legacy=True),
)
AMET_LOCATIONS = Layout(
    "amet_locations",
    "%1$s_%2$d_locs.csv",
    site_locations,
    fields=_LOCATION,
    order=("site_id", *POSITION),
)
STOK = Layout(
    "stok",
    "%1$s_%2$d.csv",
    stok_means,
    fields=f"{_LOCATION}, year int, month int, day int, hour int, value double",
    order=("site_id", *POSITION, "year", "month", "day", "hour"),
    legacy_build=partial(stok_means, legacy=True),
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        EXT,
        EXT_OBJECTIVE,
        EXT_INSTRUMENT,
        AMET_VALUES,
        AMET_LOCATIONS,
        STOK,
    )
}
