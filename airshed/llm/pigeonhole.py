"""Link 64-bit codes within a small Hamming distance, using the generalised pigeonhole principle.

Split the bits into ``m`` parts and assign part ``i`` a threshold ``t[i] >= -1``. If the sum of ``t[i] + 1`` exceeds the
distance between two codes, they differ in at most ``t[i]`` bits in some part (Qin et al., "GPH: Similarity Search in
Hamming Space", 2018). Any such allocation finds all neighbours, so each code uses the one with the fewest candidates.
Grouping correlated bits into the same part lets a code with a frequent value in that part skip it entirely.
"""

import json
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.plans.models.fitting import sum_over_batches
from airshed.scratch import materialize

BITS = 64
MAX_DISTANCE = 6
_MAX_THRESHOLD = 2
# A prime far from any power of two, so that the bin index depends on all bits of a part.
_HISTOGRAM_BINS = 499_979


def hamming_links(
    codes: DataFrame, max_distance: int, max_candidates: int = 256
) -> DataFrame:
    """Return edges (``source``, ``target``) between distinct ``code`` values within Hamming distance ``max_distance``.

    Any two codes within that distance are connected, directly or transitively. Codes that need more than roughly
    ``max_candidates`` candidates, as in a large near-duplicate cluster, are linked by an exact, linear-cost fallback.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE}")
    agreement = _bit_agreement(codes)
    n_codes = int(agreement[0, 0])
    parts = group_bits(agreement, _part_count(n_codes, max_distance))
    index = _explode_parts(codes, parts)
    estimator = CandidateEstimator(parts, _build_histograms(index, len(parts)), n_codes)
    allocation = _plan_thresholds(
        estimator, max_distance, max_candidates + estimator.ordinary_cost(max_distance)
    )
    plans = materialize(
        codes.select("code", allocation.alias("plan")).select("code", "plan.*"),
        "probe-plans",
    )
    probes = _generate_probes(plans.filter("NOT is_crowded"), parts)
    candidates = probes.withColumnRenamed("code", "source").join(
        index, ["part", "value"]
    )
    verified = candidates.filter(
        F.bit_count(F.col("source").bitwiseXOR(F.col("code"))).between(1, max_distance)
    )
    fallback_edges = _link_via_midpoints(plans.filter("is_crowded"), max_distance)
    return verified.selectExpr("source", "code AS target").unionByName(fallback_edges)


def group_bits(agreement: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into near-equal-width parts, greedily adding the bit most correlated with the current part."""
    correlation = np.abs(agreement)
    unassigned = list(range(BITS))
    parts = []
    for remaining in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(sorted(part))
    return parts


def allocate_thresholds(
    costs: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's minimum-cost thresholds and their total cost, given ``costs[part, threshold + 1, code]``.

    Uses dynamic programming over the parts. The state is how many of the ``max_distance + 1`` units are allocated.
    """
    n_parts, n_options, n_codes = costs.shape
    budget = max_distance + 1
    min_costs = np.full((budget + 1, n_codes), np.inf)
    min_costs[0] = 0
    choices = []
    for part_costs in costs:
        totals = np.full((n_options, budget + 1, n_codes), np.inf)
        for allocated in range(min(n_options, budget + 1)):
            totals[allocated, allocated:] = (
                min_costs[: budget + 1 - allocated] + part_costs[allocated]
            )
        choices.append(totals.argmin(axis=0))
        min_costs = totals.min(axis=0)
    thresholds = np.empty((n_codes, n_parts), np.int32)
    remaining = np.full(n_codes, budget)
    for part in reversed(range(n_parts)):
        allocated = choices[part][remaining, np.arange(n_codes)]
        thresholds[:, part], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[budget]


@dataclass(frozen=True)
class CandidateEstimator:
    """Estimates how many codes share a part value, using a fixed-size histogram per part."""

    parts: list[list[int]]
    histograms: np.ndarray
    n_codes: int

    def costs(self, codes: np.ndarray, max_threshold: int) -> np.ndarray:
        """Return the probe count plus the expected candidate count, indexed by ``[part, threshold + 1, code]``."""
        costs = np.zeros((len(self.parts), max_threshold + 2, len(codes)))
        for part, bits in enumerate(self.parts):
            values = codes & _bit_mask(bits)
            for distance in range(max_threshold + 1):
                for flip in _flip_masks(bits, distance):
                    # Values share bins, so attribute only the count above the mean to this value.
                    excess = (
                        self.histograms[part, (values ^ flip) % _HISTOGRAM_BINS]
                        - self.n_codes / _HISTOGRAM_BINS
                    )
                    costs[part, distance + 1] += (
                        1 + self.n_codes / 2 ** len(bits) + np.maximum(excess, 0)
                    )
        return costs.cumsum(axis=1)

    def ordinary_cost(self, max_distance: int) -> float:
        """Return a loose upper bound on the estimated cost for uniformly distributed codes, including histogram noise."""
        per_probe = (
            1
            + self.n_codes / 2 ** len(self.parts[0])
            + math.sqrt(self.n_codes / _HISTOGRAM_BINS)
        )
        return 2 * _count_uniform_probes(len(self.parts), max_distance) * per_probe


def _bit_agreement(codes: DataFrame) -> np.ndarray:
    """For each pair of bits, return the number of codes where they agree minus the number where they differ."""

    def compute_agreement(batch: pa.RecordBatch) -> np.ndarray:
        signs = (batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1) * 2.0 - 1
        return (signs.T @ signs).ravel()

    return sum_over_batches(
        codes.select("code"), compute_agreement, BITS * BITS
    ).reshape(BITS, BITS)


def _part_count(n_codes: int, max_distance: int) -> int:
    """Choose the number of parts with the lowest expected cost.

    Fewer, wider parts need more probes but yield fewer false-positive candidates, which pays off on large inputs.
    """

    def estimate_cost(n_parts: int) -> float:
        return _count_uniform_probes(n_parts, max_distance) * (
            1 + n_codes / 2 ** (BITS // n_parts)
        )

    return min(range(max_distance // 2 + 1, max_distance + 2), key=estimate_cost)


def _count_uniform_probes(n_parts: int, max_distance: int) -> int:
    """Return the number of probes per code when every threshold is 0 or 1."""
    return n_parts + (max_distance + 1 - n_parts) * (BITS // n_parts)


def _explode_parts(
    codes: DataFrame, parts: list[list[int]], *extra_cols: str
) -> DataFrame:
    values = F.array(
        *(F.col("code").bitwiseAND(F.lit(_bit_mask(bits))) for bits in parts)
    )
    return codes.select(
        "code", *extra_cols, F.posexplode(values).alias("part", "value")
    )


def _build_histograms(index: DataFrame, n_parts: int) -> np.ndarray:
    bin_counts = (
        index.groupBy("part", F.pmod("value", F.lit(_HISTOGRAM_BINS))).count().toArrow()
    )
    part, bin_index, count = (column.to_numpy() for column in bin_counts.columns)
    histograms = np.zeros((n_parts, _HISTOGRAM_BINS), np.float32)
    histograms[part, bin_index] = count
    return histograms


def _plan_thresholds(
    estimator: CandidateEstimator, max_distance: int, max_cost: float
) -> Column:
    @F.arrow_udf("thresholds array<int>, is_crowded boolean")
    def plan(codes: pa.Array) -> pa.Array:
        costs = estimator.costs(codes.to_numpy(), min(max_distance, _MAX_THRESHOLD))
        thresholds, cost = allocate_thresholds(costs, max_distance)
        threshold_lists = pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * thresholds.shape[1], thresholds.ravel()
        )
        return pa.StructArray.from_arrays(
            [threshold_lists, pa.array(cost > max_cost)], ["thresholds", "is_crowded"]
        )

    return plan("code")


def _generate_probes(plans: DataFrame, parts: list[list[int]]) -> DataFrame:
    """For each code and ``part``, generate every ``value`` within the threshold distance of the code's own value."""
    # At most a few thousand rows regardless of input size, so this is safe to broadcast.
    flips = [
        {"part": part, "threshold": threshold, "flip": flip}
        for part, bits in enumerate(parts)
        for threshold in range(_MAX_THRESHOLD + 1)
        for distance in range(threshold + 1)
        for flip in _flip_masks(bits, distance)
    ]
    part_values = _explode_parts(plans, parts, "thresholds").withColumn(
        "threshold", F.get("thresholds", "part")
    )
    flip_lookup = F.broadcast(
        plans.sparkSession.createDataFrame(pa.Table.from_pylist(flips))
    )
    return part_values.join(flip_lookup, ["part", "threshold"]).selectExpr(
        "code", "part", "value ^ flip AS value"
    )


def _link_via_midpoints(codes: DataFrame, max_distance: int) -> DataFrame:
    """Link codes through shared midpoints in Hamming space, avoiding pairwise comparisons.

    Two codes within ``d = max_distance`` have a midpoint within ``floor(d / 2)`` of one and ``ceil(d / 2)`` of the
    other. A code within ``floor(d / 2)`` of a point is within ``d`` of every code that generates that point, so it can
    serve as their hub. The number of codes per point is bounded by the number of points generated per code.
    """
    flips = [
        {"flip": flip, "is_near": distance <= max_distance // 2}
        for distance in range(math.ceil(max_distance / 2) + 1)
        for flip in _flip_masks(list(range(BITS)), distance)
    ]
    flip_array = F.from_json(
        F.lit(json.dumps(flips)), "array<struct<flip: bigint, is_near: boolean>>"
    )
    midpoints = codes.select("code", F.inline(flip_array)).selectExpr(
        "code", "is_near", "code ^ flip AS point"
    )
    hub = F.min(F.when(F.col("is_near"), F.col("code"))).over(
        Window.partitionBy("point")
    )
    return midpoints.select(F.col("code").alias("source"), hub.alias("target")).filter(
        "source != target"
    )


def _bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: list[int], n_flips: int) -> list[int]:
    return [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, n_flips)]
