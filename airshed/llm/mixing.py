"""Mixing sources to target weights by capped water-filling, in built-in functions only.

Every source is owed a share of the word budget in proportion to its weight, but can't give more than ``max_epochs``
times its size. What capped sources can't give is shared among the others by weight, until none is above its cap.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.rows import left_join_lookup
from airshed.llm.text import count_words
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import number_rows
from airshed.scratch import materialize

# The draws of a source are summed in 2**14 ranges, and only one of these is ever sorted.
_RANGE_BITS = 14
_MIN_DRAW = -(2**63)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle``, over and over, to each ``source`` in code point order with null last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
    )
    numbered = number_rows(
        materialize(sources, "sources"), ["all"], ["is_null", "source"]
    )
    turn = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit([float(weight) for weight in cycle])[turn].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``repetitions``.

    ``weights`` has ``source`` and ``weight``; ``budget`` is the size of the mix as a multiple of the corpus. Each
    document is repeated for its source's whole epochs. The fractional epoch goes to documents in the order of a seeded
    draw until it is used up, so a source misses its target by at most half a document, however the rows are split.

    A null text has size 0, and null is a source like any other. Weights of one source add up; a source without a
    positive, finite weight or without words gives nothing. Rows with equal or null ids in one source are drawn
    together. If the caps can't meet the budget, all sources stop at theirs. Added columns replace any so named.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget can't be negative, and max_epochs must be positive"
        )
    source = F.struct("source")
    size = count_words(F.col("text"))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sizes = materialize(
        documents.select(source.alias("key"), draw.alias("draw"), size.alias("size")),
        "sizes",
    )
    usable = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    sources = (
        sizes.unionByName(
            usable.select(source.alias("key"), "weight"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .fillna(0)
    )
    targets = _allocate_source_targets(
        materialize(sources, "source-sizes"), budget, max_epochs
    )
    rule = F.struct("epochs", F.coalesce("cut", F.lit(_MIN_DRAW)).alias("cut"))
    plans = targets.join(_find_sampling_cutoffs(sizes, targets), "key", "left")
    lookup = plans.select("key", "source_size", "target", rule.alias("repetitions"))
    repetitions = F.col("repetitions.epochs") + (draw <= F.col("repetitions.cut")).cast(
        "int"
    )
    return left_join_lookup(documents, source, lookup).withColumns(
        {"size": size, "repetitions": repetitions}
    )


def repeat_documents(planned: DataFrame) -> DataFrame:
    """The mix itself: each row of ``plan_mix`` once per repetition, numbered from 1 as ``epoch``."""
    return planned.filter("repetitions > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "repetitions"))
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, split into whole ``epochs`` and the words of the ``rest``."""
    cap = F.col("source_size") * float(max_epochs)
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * level > cap
        total, now_capped, capped_words, open_weight = sources.select(
            _sum_or_zero(F.col("source_size")),
            F.count_if(is_capped),
            _sum_or_zero(F.when(is_capped, F.col("source_size"))) * max_epochs,
            _sum_or_zero(F.when(~is_capped, F.col("weight"))),
        ).first()
        if now_capped <= n_capped or not open_weight:
            break
        level = (total * budget - capped_words) / open_weight
        n_capped = now_capped
    exact_epochs = F.coalesce(
        F.try_divide(F.col("weight") * level, "source_size"), F.lit(0)
    )
    epochs = F.floor(F.least(exact_epochs, F.lit(max_epochs))).cast("int")
    filled = sources.withColumns(
        {"target": F.least(F.col("weight") * level, cap), "epochs": epochs}
    )
    return filled.withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The greatest draw, the ``cut``, whose document has its middle within its source's ``rest``."""
    ranged = sizes.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    crossing = (
        _cumulative_sizes(ranged, "range")
        .join(targets.select("key", "rest"), "key")
        .filter("before < rest AND rest <= before + size")
        .selectExpr("key", "range", "rest - before AS rest")
    )
    draws = _cumulative_sizes(
        join_skewed_lookup(ranged, crossing, ["key", "range"]), "draw", "range", "rest"
    )
    last_taken = F.max(
        F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("draw"))
    )
    end_of_earlier_ranges = F.try_subtract(
        F.shiftleft("range", 64 - _RANGE_BITS), F.lit(1)
    )
    return (
        draws.groupBy("key", "range")
        .agg(F.coalesce(last_taken, end_of_earlier_ranges).alias("cut"))
        .drop("range")
    )


def _cumulative_sizes(sizes: DataFrame, order: str, *carried: str) -> DataFrame:
    """Per source and value of ``order``: its ``size``, and the size of all that come ``before`` it."""
    summed = sizes.groupBy("key", order, *carried).agg(F.sum("size").alias("size"))
    return summed.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("key").orderBy(order)) - F.col("size"),
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
