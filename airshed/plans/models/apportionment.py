"""Positive matrix factorisation (Paatero and Tapper, 1994) of speciated daily samples.

A sample is identified by site and date. Its concentrations are modelled as non-negative contributions from a few
sources, each with one non-negative profile. Fitting uses alternating least squares: tasks solve for the contributions
given the current profiles and return sufficient statistics, from which the driver updates the profiles.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import is_finite
from airshed.operators import conversion
from airshed.operators.readings import to_readings
from airshed.operators.series import pivot_parameters
from airshed.periods import Period
from airshed.plans.models.fitting import as_matrix, solve_nonnegative, sum_over_batches
from airshed.scratch import materialize
from airshed.sources.tables import Tables

# Particle components, hydrocarbons and carbonyls. Order matters: each source is initialised from a contiguous slice.
SPECIES = {
    "sulfate": "88403",
    "organic_carbon": "88305",
    "elemental_carbon": "88307",
    "benzene": "45201",
    "butadiene": "43218",
    "acrolein": "43505",
    "acrolein_verified": "43509",
    "formaldehyde": "43502",
    "acetaldehyde": "43503",
}

# Uncertainties, in units of the species median. By convention, missing values are median-imputed and downweighted.
_RELATIVE_ERROR = 0.15
_ERROR_AT_ZERO = 0.1
_ERROR_IF_MISSING = 4.0


@dataclass(frozen=True)
class SourceModel:
    """PMF model. ``profiles`` has a row per source and a column per species, in units of the species' ``medians``."""

    species: list[str]
    medians: np.ndarray
    profiles: np.ndarray

    def solve(
        self, concentrations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sample's source strengths, along with the scaled values and weights used to fit them."""
        scaled = np.nan_to_num(np.maximum(concentrations / self.medians, 0), nan=1.0)
        uncertainties = np.where(
            np.isnan(concentrations),
            _ERROR_IF_MISSING,
            _RELATIVE_ERROR * scaled + _ERROR_AT_ZERO,
        )
        weights = uncertainties**-2
        gram = np.einsum(
            "ns,is,js->nij", weights, self.profiles, self.profiles, optimize=True
        )
        return (
            solve_nonnegative(gram, (weights * scaled) @ self.profiles.T, sweeps=20),
            scaled,
            weights,
        )


def pivot_species_samples(
    concentrations: DataFrame, species: Mapping[str, str] = SPECIES
) -> DataFrame:
    """Pivot to one column per species and one row per site and date with at least one species measured."""
    finite = concentrations.filter(is_finite(F.col("value")))
    return materialize(
        pivot_parameters(finite, ["site_id", "obs_date"], dict(species)), "samples"
    )


def fit_sources(
    samples: DataFrame,
    n_sources: int = 3,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> SourceModel:
    """Fit source profiles to all samples, stopping once the relative decrease in loss is within ``tolerance``."""
    species = samples.drop("site_id", "obs_date").columns
    medians_df = samples.select(
        *(
            F.percentile_approx(F.when(F.col(c) > 0, F.col(c)), 0.5).alias(c)
            for c in species
        )
    )
    medians = {
        name: median
        for name, median in medians_df.first().asDict().items()
        if median is not None
    }
    n_species = len(medians)
    initial_mask = (
        np.arange(n_species) * n_sources // max(n_species, 1)
        == np.arange(n_sources)[:, None]
    )
    model = SourceModel(
        list(medians),
        np.array(list(medians.values())),
        np.where(initial_mask, 1.0, 0.05),
    )
    concentrations = samples.select(F.array(*medians).alias("amounts"))
    previous_loss = np.inf
    for _ in range(max_iterations if medians else 0):
        sums = sum_over_batches(
            concentrations,
            partial(_compute_normal_equations, model),
            n_species * n_sources * (n_sources + 1) + 1,
        )
        normal_equations = sums[:-1].reshape(n_species, n_sources, -1)
        loss = sums[-1]
        profiles = solve_nonnegative(
            normal_equations[..., :-1], normal_equations[..., -1], sweeps=200
        ).T
        model = SourceModel(model.species, model.medians, profiles)
        if loss >= (1 - tolerance) * previous_loss:
            break
        previous_loss = loss
    return model


def compute_source_contributions(samples: DataFrame, model: SourceModel) -> DataFrame:
    """Return one row per sample and ``source``, with its ``contribution`` in ug/m3 and its ``share`` of the sample.

    Contributions cover only the ``n_species`` measured in the sample. ``profile`` gives each species' share of the
    source's mass, and ``misfit`` is the sample's root mean square residual, in units of its uncertainties.
    """
    mass_profiles = model.profiles * model.medians

    @F.arrow_udf("contributions array<double>, n_species bigint, misfit double")
    def apportion(sample_arrays: pa.Array) -> pa.Array:
        concentrations = as_matrix(sample_arrays)
        is_measured = ~np.isnan(concentrations)
        strengths, scaled, weights = model.solve(concentrations)
        sse = np.sum(
            is_measured * weights * (scaled - strengths @ model.profiles) ** 2, axis=1
        )
        masses = strengths * (is_measured @ mass_profiles.T)
        contributions = pa.ListArray.from_arrays(
            np.arange(len(masses) + 1) * len(mass_profiles), masses.ravel()
        )
        fields = [
            contributions,
            is_measured.sum(axis=1),
            np.sqrt(sse / np.maximum(is_measured.sum(axis=1), 1)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["contributions", "n_species", "misfit"]
        )

    shares = mass_profiles / np.maximum(
        mass_profiles.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    species = F.lit(model.species).cast("array<string>")
    profiles = F.array(
        *(
            F.map_from_arrays(species, F.lit(row).cast("array<double>"))
            for row in shares.tolist()
        )
    )
    return (
        samples.withColumn(
            "fit", apportion(F.array(*model.species).cast("array<double>"))
        )
        .selectExpr(
            "site_id",
            "obs_date",
            "fit.*",
            "posexplode(fit.contributions) AS (source, contribution)",
        )
        .withColumn(
            "share",
            F.expr(
                "try_divide(contribution, aggregate(contributions, 0D, (sum, one) -> sum + one))"
            ),
        )
        .withColumn("profile", profiles[F.col("source")])
        .select(
            "site_id",
            "obs_date",
            "source",
            "contribution",
            "share",
            "n_species",
            "misfit",
            "profile",
        )
    )


def _compute_normal_equations(model: SourceModel, batch: pa.RecordBatch) -> np.ndarray:
    """Return the flattened normal equations for each species' profile column, followed by the weighted loss."""
    strengths, scaled, weights = model.solve(as_matrix(batch["amounts"]))
    gram = np.einsum("ns,ni,nj->sij", weights, strengths, strengths, optimize=True)
    rhs = (weights * scaled).T @ strengths
    loss = np.sum(weights * (scaled - strengths @ model.profiles) ** 2)
    return np.append(np.concatenate([gram, rhs[..., None]], axis=2), loss)


def source_apportionment(
    spark: SparkSession, data_dir: str, table: str = "daily_obs"
) -> DataFrame:
    """Decompose particle components and toxic gases into source profiles and their daily contributions per site.

    Sources are best resolved from a ``table`` such as ``speciation_obs``, where most species are sampled together.
    """
    tables = Tables(spark, data_dir)
    readings = to_readings(tables.read(table), Period.DAILY)
    samples = pivot_species_samples(
        conversion.concentrations(readings, tables.catalog())
    )
    return compute_source_contributions(samples, fit_sources(samples))
