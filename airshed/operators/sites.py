"""Site locations. A site may report several positions; the maximum (longitude, latitude) pair is canonical."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.sphere import has_valid_coordinates
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.readings import POSITION
from airshed.tasks import repartition_if_marked


def site_locations(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct site and position combinations, including those with null coordinates."""
    return readings.select(*within, "site_id", *POSITION).distinct()


def select_site_positions(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each site's canonical position: its maximum coordinate pair, ordered by longitude, then latitude."""
    site_keys = [*within, "site_id"]
    with_coords = repartition_if_marked(
        readings.dropna(subset=list(POSITION)), [*site_keys, "longitude"]
    )
    # Taking the max of a struct needs a sort, so reduce the row count with a hash aggregate first.
    per_longitude = with_coords.groupBy(*site_keys, "longitude").agg(
        F.max("latitude").alias("latitude")
    )
    max_positions = per_longitude.groupBy(site_keys).agg(
        F.max(F.struct(*POSITION)).alias("position")
    )
    return max_positions.select(*site_keys, "position.*")


def standardize_site_positions(
    readings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Replace each reading's coordinates with its site's canonical position, or null if the site has none."""
    return join_skewed_lookup(
        readings.drop(*POSITION),
        select_site_positions(readings, within),
        [*within, "site_id"],
        "left",
    )


def compute_yearly_site_means(concentrations: DataFrame) -> DataFrame:
    """Compute the mean ``level`` and maximum valid position per site and year, dropping sites with no valid position.

    Readings without a position still contribute to the mean.
    """
    per_position = concentrations.groupBy(
        F.year("obs_date").alias("year"), "site_id", *POSITION
    ).agg(F.sum("value").alias("total"), F.count("*").alias("n_rows"))
    per_site = per_position.groupBy("year", "site_id").agg(
        F.expr("sum(total) / sum(n_rows) AS level"),
        F.max(F.when(has_valid_coordinates(), F.struct(*POSITION))).alias("position"),
    )
    return per_site.filter("position IS NOT NULL").select(
        "year", "site_id", "position.*", "level"
    )
