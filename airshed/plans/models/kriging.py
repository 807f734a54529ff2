"""Local space-time kriging of log-transformed daily site series, with one model per parameter.

Time is split into 13-week blocks, padded on both sides by the maximum lag that an estimate uses. Spark joins each
target location and block to the series of its nearest sites. Each neighbourhood has a bounded size, so tasks can
process them in batches.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.sphere import AXES, in_space, has_valid_coordinates, length
from airshed.functions.values import is_finite
from airshed.operators.joins import broadcast_if_small, join_skewed_lookup
from airshed.operators.large_groups import apply_by_group_size, number_rows
from airshed.operators.layouts import stok_means
from airshed.operators.nearest import PointIndex
from airshed.operators.readings import POSITION
from airshed.periods import Period
from airshed.plans.models.covariance import Covariance, compute_kriging_weights
from airshed.plans.models.fitting import as_matrix, get_parent_indices
from airshed.scratch import materialize
from airshed.session import use_default_settings, get_shuffle_partitions
from airshed.sources.tables import Tables
from airshed.tasks import limit_task_size

BLOCK_DAYS = 91

_BLOCK_KEY = ["parameter_code", "block"]
_CHAIN_KEY = [*_BLOCK_KEY, "cell"]
# Sites are paired within cells of each of these sizes, so pairs span all distances regardless of network density.
_PAIRING_EDGES_KM = [16.0, 64.0, 256.0, 1024.0, 4096.0]
_TARGETS_PER_BATCH = 32
_PAIRS_PER_BATCH = 512
_Z_SCORE_95 = 1.959964
# Task size is bounded, so delay the fallback from hash aggregation and sort whole series instead of every reading.
_HASH_AGGREGATE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000"
}


class KrigingModel(NamedTuple):
    """A parameter's mean and covariance on the scale of log(1 + concentration)."""

    mean: float
    covariance: Covariance


@dataclass(frozen=True)
class Neighborhood:
    """Kriging search neighbourhood.

    An estimate uses the ``n_readings`` readings with the highest covariance to the target, selected from the
    ``n_sites`` nearest sites within ``max_lag_days``.
    """

    n_sites: int = 8
    max_lag_days: int = 3
    n_readings: int = 12

    def estimates(self, models: Mapping[str, KrigingModel]) -> Column:
        """Return an array column of estimates at a target's ``point`` from its ``neighbors``, one per block day."""

        @F.arrow_udf(
            "array<struct<log_mean double, log_std double, n_readings bigint>>"
        )
        def estimate(
            parameters: pa.Array, points: pa.Array, neighbors: pa.Array
        ) -> pa.Array:
            result = np.zeros((3, len(points), BLOCK_DAYS))
            for parameter in parameters.unique():
                row_idx = np.flatnonzero(pc.equal(parameters, parameter))
                for chunk in np.split(
                    row_idx, range(_TARGETS_PER_BATCH, len(row_idx), _TARGETS_PER_BATCH)
                ):
                    targets = as_matrix(points.take(chunk))
                    result[:, chunk] = self._estimate_days(
                        models[parameter.as_py()], targets, neighbors.take(chunk)
                    )
            mean, variance, n_readings = result.reshape(3, -1)
            fields = {
                "log_mean": mean,
                "log_std": np.sqrt(variance),
                "n_readings": n_readings.astype(np.int64),
            }
            daily_estimates = pa.StructArray.from_arrays(
                list(fields.values()), list(fields)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * BLOCK_DAYS, daily_estimates
            )

        return estimate("parameter_code", "point", F.coalesce("neighbors", F.array()))

    def pair_sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the squared differences between each row's ``readings`` and ``others``, summed by lag."""
        for batch in filter(len, batches):
            chunks = (
                batch.slice(offset, _PAIRS_PER_BATCH)
                for offset in range(0, len(batch), _PAIRS_PER_BATCH)
            )
            sum_squares, n_pairs = np.concatenate(
                [self._lag_sums(chunk) for chunk in chunks], axis=2
            )
            for lag in range(self.max_lag_days + 1):
                columns = {
                    name: batch[name] for name in ("parameter_code", "km", "same_site")
                } | {
                    "days": np.full(len(batch), lag),
                    "squares": sum_squares[lag],
                    "n_pairs": n_pairs[lag].astype(np.int64),
                }
                yield pa.record_batch(columns).filter(columns["n_pairs"] > 0)

    def _lag_sums(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Return the sum and count of squared differences by lag and pair. ``pairs`` should fit in the CPU cache."""
        left, right = (
            self._by_day(pairs[name])[:, self.max_lag_days :]
            for name in ("readings", "others")
        )
        sums = np.empty((2, self.max_lag_days + 1, len(pairs)))
        for lag in range(self.max_lag_days + 1):
            squared_diffs = right[:, lag : lag + BLOCK_DAYS] - left[:, :BLOCK_DAYS]
            squared_diffs *= squared_diffs
            sums[1, lag] = BLOCK_DAYS - np.isnan(squared_diffs).sum(
                axis=1, dtype=np.int16
            )
            sums[0, lag] = np.fmax(squared_diffs, 0, out=squared_diffs).sum(axis=1)
        return sums

    def _estimate_days(
        self, model: KrigingModel, targets: np.ndarray, neighbors: pa.ListArray
    ) -> np.ndarray:
        """Return the mean, variance and reading count by target and day. Days without readings get the prior."""
        points, log_values = self._unpack(neighbors)
        covariance = model.covariance
        sill = sum(model.covariance.sills)
        # A candidate is a (site, lag) pair. Its covariances, and so its rank for a target, are the same on every day.
        site, lag = (
            grid.ravel()
            for grid in np.mgrid[
                : self.n_sites, -self.max_lag_days : self.max_lag_days + 1
            ]
        )
        target_cov = covariance(
            np.linalg.norm(points - targets[:, None], axis=2)[:, site],
            np.abs(lag),
            False,
        )
        ranked = np.argsort(-target_cov, axis=1, kind="stable")
        windows = sliding_window_view(log_values, BLOCK_DAYS, axis=2).reshape(
            len(targets), len(site), BLOCK_DAYS
        )
        values = windows[np.arange(len(targets))[:, None], ranked].transpose(0, 2, 1)
        is_used = ~np.isnan(values)
        is_used &= is_used.cumsum(axis=2) <= self.n_readings
        n_readings = is_used.sum(axis=2)

        # Sampling follows schedules, so many days use the same candidates. Deduplicate per target to reuse the weights.
        target, day = np.nonzero(n_readings)
        patterns = np.column_stack(
            [target.astype(np.uint8), np.packbits(is_used[target, day], axis=1)]
        )
        _, unique_idx, inverse_idx = np.unique(
            patterns.view(f"V{patterns.shape[1]}").ravel(), True, True
        )
        pattern_target = target[unique_idx, None]
        masks = is_used[target[unique_idx], day[unique_idx]]
        used_idx = np.argsort(~masks, axis=1, kind="stable")[:, : self.n_readings]
        sites = site[ranked[pattern_target, used_idx]]
        lags = lag[ranked[pattern_target, used_idx]]
        distances = np.linalg.norm(
            points[:, :, None] - points[:, None], axis=3, keepdims=True
        )
        cov_by_lag = covariance(
            distances,
            np.arange(2 * self.max_lag_days + 1),
            np.eye(self.n_sites)[..., None],
        )
        pairwise_cov = cov_by_lag[
            pattern_target[..., None],
            sites[..., None],
            sites[:, None],
            np.abs(lags[..., None] - lags[:, None]),
        ]
        is_observed = np.take_along_axis(masks, used_idx, axis=1)
        weights, variances = compute_kriging_weights(
            pairwise_cov,
            target_cov[pattern_target, ranked[pattern_target, used_idx]],
            is_observed,
            sill,
        )

        result = np.stack(
            [
                np.full(n_readings.shape, model.mean),
                np.full(n_readings.shape, sill),
                n_readings,
            ]
        )
        means = np.nansum(
            weights[inverse_idx]
            * values[target[:, None], day[:, None], used_idx[inverse_idx]],
            axis=1,
        )
        result[:2, target, day] = means, variances[inverse_idx]
        return result

    def _by_day(self, readings: pa.StructArray) -> np.ndarray:
        """Return a dense matrix with a row per series and a column per day of the padded block, NaN if missing."""
        matrix = np.full((len(readings), BLOCK_DAYS + 2 * self.max_lag_days), np.nan)
        days, log_values = readings.flatten()
        matrix[
            get_parent_indices(days), days.flatten().to_numpy() + self.max_lag_days
        ] = log_values.flatten()
        return matrix

    def _unpack(self, neighbors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coordinates and daily values of each target's neighbours, padded with NaN to ``n_sites``."""
        sites = neighbors.flatten()
        points = sites.field("point").flatten().to_numpy().reshape(-1, len(AXES))
        site_rows = np.hstack([points, self._by_day(sites.field("readings"))])
        padded = np.full((len(neighbors), self.n_sites, site_rows.shape[1]), np.nan)
        padded[
            np.arange(self.n_sites) < neighbors.value_lengths().to_numpy()[:, None]
        ] = site_rows
        return padded[..., : len(AXES)], padded[..., len(AXES) :]


class SiteSeries:
    """The STOK series of any number of parameters, prepared for kriging."""

    def __init__(
        self, concentrations: DataFrame, neighborhood: Neighborhood = Neighborhood()
    ):
        self._neighborhood = neighborhood
        with limit_task_size(concentrations), use_default_settings(
            concentrations.sparkSession, _HASH_AGGREGATE_SETTINGS
        ):
            self._blocks = materialize(
                _build_site_blocks(concentrations, neighborhood.max_lag_days),
                "site-blocks",
            )
        points = self._blocks.selectExpr(*_BLOCK_KEY, "site_id AS point_id", *POSITION)
        with limit_task_size(points):
            # Request one extra neighbour, since each site's nearest match is itself.
            self._index = PointIndex(
                points, neighborhood.n_sites + 1, within=_BLOCK_KEY
            )

    def fit(self) -> dict[str, KrigingModel]:
        """Fit each parameter's model to its empirical space-time variogram of same-site and cross-site pairs."""
        with limit_task_size(self._blocks):
            binned = self._binned_differences().collect()
            means = self._own_days().groupBy("parameter_code").avg("log").collect()
        variograms = defaultdict(list)
        for row in sorted(binned):
            variograms[row.parameter_code].append(
                (row.km, row.days, row.same_site, row.semivariance, row.n_pairs)
            )
        return {
            code: KrigingModel(
                mean, Covariance.fit(*np.array(variograms[code], dtype=float).T)
            )
            for code, mean in means
        }

    def _binned_differences(self) -> DataFrame:
        pairs = self._site_pairs().mapInArrow(
            self._neighborhood.pair_sums,
            "parameter_code string, km double, same_site boolean, days bigint, squares double, n_pairs bigint",
        )
        return pairs.groupBy(
            "parameter_code", "days", "same_site", F.expr("floor(2 * log2(1 + km))")
        ).agg(
            F.expr("sum(km * n_pairs) / sum(n_pairs) AS km"),
            F.expr("sum(squares) / sum(n_pairs) / 2 AS semivariance"),
            F.sum("n_pairs").alias("n_pairs"),
        )

    def grid_places(self, degrees: float) -> DataFrame:
        """Return the grid cell centres covering each parameter's bounding box, for every block in its time span."""
        cells = {name: F.floor(F.col(name) / degrees) for name in POSITION} | {
            "block": F.col("block")
        }
        has_day_in_block = F.exists(
            "readings.day", lambda day: day.between(0, BLOCK_DAYS - 1)
        )
        grid = self._blocks.filter(has_day_in_block).groupBy("parameter_code")
        grid = grid.agg(
            *(
                F.sequence(F.min(cell), F.max(cell)).alias(name)
                for name, cell in cells.items()
            )
        )
        for name in cells:
            grid = grid.withColumn(name, F.explode(name))
        return grid.withColumns(
            {name: (F.col(name) + 0.5) * degrees for name in POSITION}
        ).filter(has_valid_coordinates())

    def krige(
        self, targets: DataFrame, models: Mapping[str, KrigingModel]
    ) -> DataFrame:
        """Estimate each of the ``targets`` (parameter, block and position) on every day of its block.

        ``estimate`` is the median in ug/m3, and ``lower_95`` and ``upper_95`` bound the 95% prediction interval for a
        new monitor at that location. ``log_std`` is the standard error on the scale of log(1 + concentration). Where
        ``n_readings`` is 0, these are derived from the parameter's overall mean and variance.
        """
        return (
            self._with_neighbors(
                targets,
                self._index.nearest(targets, POSITION),
                [*_BLOCK_KEY, *POSITION],
            )
            .select(
                *_BLOCK_KEY,
                *POSITION,
                F.posexplode(self._neighborhood.estimates(models)).alias(
                    "day", "found"
                ),
            )
            .selectExpr(
                "parameter_code",
                *POSITION,
                f"date_from_unix_date(block * {BLOCK_DAYS} + day) AS obs_date",
                "greatest(expm1(found.log_mean), 0) AS estimate",
                f"greatest(expm1(found.log_mean - {_Z_SCORE_95} * found.log_std), 0) AS lower_95",
                f"greatest(expm1(found.log_mean + {_Z_SCORE_95} * found.log_std), 0) AS upper_95",
                "found.log_std",
                "found.n_readings",
            )
        )

    def cross_validate(self, models: Mapping[str, KrigingModel]) -> DataFrame:
        """Run leave-one-site-out cross-validation and return log-scale error metrics per parameter and site.

        ``n_kriged`` counts the days for which a neighbour had a reading; the rest use the parameter's overall mean.
        """
        with limit_task_size(self._blocks):
            return materialize(self._site_errors(models), "site-errors")

    def _site_errors(self, models: Mapping[str, KrigingModel]) -> DataFrame:
        return (
            self._sites_with_neighbors()
            .withColumn("estimates", self._neighborhood.estimates(models))
            .withColumn("own_days", F.expr("arrays_zip(readings.day, readings.log)"))
            .selectExpr(
                "*",
                "inline(transform(own_days, own -> (own.log, get(estimates, own.day) AS found)))",
            )
            .filter("found IS NOT NULL")
            .withColumn("error", F.expr("found.log_mean - log"))
            .groupBy("parameter_code", "site_id")
            .agg(
                F.count("*").alias("n_days"),
                F.expr("count_if(found.n_readings > 0) AS n_kriged"),
                F.avg("error").alias("log_bias"),
                F.expr("sqrt(avg(error * error)) AS log_rmse"),
                F.expr(
                    f"avg(int(abs(error) <= {_Z_SCORE_95} * found.log_std)) AS share_within_95"
                ),
            )
        )

    def _own_days(self) -> DataFrame:
        """Return one row per reading, excluding the duplicates in the block padding."""
        exploded = self._blocks.selectExpr(
            "*", "inline(arrays_zip(readings.day, readings.log))"
        )
        return exploded.filter(F.col("day").between(0, BLOCK_DAYS - 1))

    def _site_pairs(self) -> DataFrame:
        """Pair each series with itself and, for each cell size, with the next series in its cell in hash order."""
        site_key = [*_BLOCK_KEY, "site_id"]
        with_coords = self._blocks.withColumns(in_space())
        cell = F.struct(
            "edge", *(F.floor(F.col(axis) / F.col("edge")).alias(axis) for axis in AXES)
        )
        with_cell_sizes = with_coords.withColumn(
            "edge", F.explode(F.lit(_PAIRING_EDGES_KM))
        )
        hashed_sites = with_cell_sizes.select(
            *site_key, cell.alias("cell"), F.xxhash64(*site_key, "edge").alias("draw")
        )
        pairs = apply_by_group_size(
            hashed_sites, _CHAIN_KEY, _link_sites_by_window, _link_sites_by_join
        )
        pairs = pairs.union(with_coords.select(*site_key, "site_id")).distinct()
        # Both sides select the same columns, so Spark can reuse one shuffle of the series for both joins.
        left = with_coords.selectExpr(*site_key, "readings", "(x, y, z) AS here")
        right = left.toDF(*_BLOCK_KEY, "other_id", "others", "there")
        return (
            pairs.join(left, site_key)
            .join(right, [*_BLOCK_KEY, "other_id"])
            .withColumn("km", length("here.{0} - there.{0}"))
            .selectExpr(
                "parameter_code",
                "km",
                "site_id = other_id AS same_site",
                "readings",
                "others",
            )
        )

    def _series(self) -> DataFrame:
        point = F.array(*in_space().values()).alias("point")
        return self._blocks.select(
            *_BLOCK_KEY, F.col("site_id").alias("point_id"), point, "readings"
        )

    def _sites_with_neighbors(self) -> DataFrame:
        """Return each site's ``point`` and ``readings`` per block, along with those of its ``neighbors``.

        Neighbourhoods are partitioned by area. This keeps duplicates of a series close together in the shuffle, where
        they compress to little more than the size of one copy.
        """
        nearest = self._index.nearest(self._blocks.drop("readings"), ["site_id"])
        # A site's own series is fetched in the same join as its neighbours', at rank 0.
        ranks = F.when(F.col("neighbor_rank") == 1, F.lit([0, 1])).otherwise(
            F.array("neighbor_rank")
        )
        neighbor_pairs = (
            nearest.withColumn("neighbor_rank", F.explode(ranks))
            .filter("neighbor_rank = 0 OR point_id != site_id")
            .withColumn("point_id", F.expr("IF(neighbor_rank = 0, site_id, point_id)"))
            .select(*_BLOCK_KEY, "area", "site_id", "neighbor_rank", "point_id")
        )
        return (
            join_skewed_lookup(
                materialize(neighbor_pairs, "neighbors"),
                self._series(),
                [*_BLOCK_KEY, "point_id"],
            )
            .repartition(get_shuffle_partitions(nearest.sparkSession), "area")
            .groupBy("area", *_BLOCK_KEY, "site_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("neighbor_rank", "point", "readings"))
                ).alias("ranked")
            )
            .selectExpr(
                *_BLOCK_KEY,
                "site_id",
                "ranked[0].point AS point",
                "ranked[0].readings AS readings",
                f"slice(ranked, 2, {self._neighborhood.n_sites}) AS neighbors",
            )
        )

    def _with_neighbors(
        self, targets: DataFrame, nearest: DataFrame, key: list[str]
    ) -> DataFrame:
        """Add each target's Cartesian ``point``, and the points and readings of its ``neighbors``, if it has any.

        Only series used by a target are replicated and aggregated, so that cost scales with the number of targets
        rather than the size of the network.
        """
        site_key = [*_BLOCK_KEY, "point_id"]
        with limit_task_size(self._blocks):
            ranked = nearest.filter(
                F.col("neighbor_rank") <= self._neighborhood.n_sites
            )
            neighbor_pairs = materialize(
                ranked.select(*key, "point_id", "neighbor_rank"), "neighbors"
            )
            used_series = join_skewed_lookup(
                self._series(),
                neighbor_pairs.select(site_key).distinct(),
                site_key,
                "left_semi",
            )
            used_series = materialize(used_series, "used-series")
        # The neighbour pairs compress so well that, without the merge hint, Spark would broadcast millions of them.
        neighbors = neighbor_pairs.hint("merge").join(
            broadcast_if_small(used_series), site_key
        )
        point = F.array(*in_space().values()).alias("point")
        sorted_neighbors = F.sort_array(
            F.collect_list(F.struct("neighbor_rank", "point", "readings"))
        )
        # Neighbourhoods are compute-heavy for their size, so their partitions must not be coalesced.
        n_partitions = get_shuffle_partitions(targets.sparkSession)
        neighborhoods = (
            neighbors.repartition(n_partitions, *key)
            .groupBy(key)
            .agg(sorted_neighbors.alias("neighbors"))
        )
        return (
            targets.repartition(n_partitions, *key)
            .join(neighborhoods.hint("merge"), key, "left")
            .select("*", point)
        )


def _link_sites_by_window(drawn: DataFrame) -> DataFrame:
    successor = F.lead("site_id").over(Window.partitionBy(_CHAIN_KEY).orderBy("draw"))
    return drawn.select(*_BLOCK_KEY, "site_id", successor.alias("other_id")).filter(
        "other_id IS NOT NULL"
    )


def _link_sites_by_join(drawn: DataFrame) -> DataFrame:
    numbered = number_rows(drawn, _CHAIN_KEY, ["draw"])
    successors = numbered.selectExpr(
        *_CHAIN_KEY, "row_no - 1 AS row_no", "site_id AS other_id"
    )
    return numbered.join(successors, [*_CHAIN_KEY, "row_no"]).select(
        *_BLOCK_KEY, "site_id", "other_id"
    )


def _build_site_blocks(concentrations: DataFrame, max_lag_days: int) -> DataFrame:
    """Return one row per parameter, site and ``block``, with the site's latest position and its ``readings``.

    Readings are stored as parallel arrays, ``day`` (offset from the block start) and ``log``, which take a third of
    the space of an array of structs.
    """
    valid = concentrations.filter(has_valid_coordinates() & is_finite(F.col("value")))
    series = stok_means(
        valid.withColumn("file_year", F.year("obs_date")),
        ["parameter_code", "file_year"],
    )
    first_block, last_block = (
        f"int(floor((day + {lag}) / {BLOCK_DAYS}))"
        for lag in (-max_lag_days, max_lag_days)
    )
    reading = F.expr(
        f"(smallint(day - block * {BLOCK_DAYS}) AS day, log1p(greatest(value, 0)) AS log)"
    )
    return (
        series.withColumn("day", F.unix_date("obs_date"))
        .withColumn("block", F.expr(f"explode(sequence({first_block}, {last_block}))"))
        .repartition(*_BLOCK_KEY, "site_id")
        .groupBy(*_BLOCK_KEY, "site_id")
        .agg(
            *(F.max_by(name, "day").alias(name) for name in POSITION),
            F.collect_list(reading).alias("pairs"),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "site_id",
            *POSITION,
            "(pairs.day AS day, pairs.log AS log) AS readings",
        )
        .sortWithinPartitions(*_BLOCK_KEY, "site_id")
    )


def space_time_kriging(
    spark: SparkSession,
    data_dir: str,
    parameters: Sequence[str] = (),
    degrees: float = 1.0,
) -> DataFrame:
    """Estimate every parameter's daily concentration, with its uncertainty, on a grid across the whole network."""
    series = SiteSeries(
        Tables(spark, data_dir).concentrations(Period.DAILY, *parameters)
    )
    return series.krige(materialize(series.grid_places(degrees), "grid"), series.fit())


def kriging_cross_validation(
    spark: SparkSession, data_dir: str, parameters: Sequence[str] = ()
) -> DataFrame:
    """Measure how well each site is predicted by its neighbours, per parameter, to find redundant and outlier sites."""
    series = SiteSeries(
        Tables(spark, data_dir).concentrations(Period.DAILY, *parameters)
    )
    return series.cross_validate(series.fit())
