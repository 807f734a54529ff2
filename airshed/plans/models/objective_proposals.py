"""Predict missing monitor objectives from features of the monitors' readings.

A monitor near an emission source has higher readings and different peak hours than a rural one, and the other
monitors at its site show the same pattern.
"""

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import OZONE, Catalog
from airshed.functions.values import is_finite
from airshed.operators.conversion import convert
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import number_rows
from airshed.operators.objectives import with_objective
from airshed.operators.readings import MONITOR
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.session import get_shuffle_partitions
from airshed.sources.tables import Tables

_TIME_OF_DAY_COLUMNS = [f"hours_from_{hour}" for hour in range(0, 24, 3)]


def monitor_features(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a ``features`` array for each catalogued monitor, including those with no valid readings.

    Features cover the monitor's level relative to others with the same parameter, its standard deviation, its
    diurnal cycle, and the site averages of these. Values are log-transformed to reduce the effect of spikes.
    Missing features are filled with 0.
    """
    value = F.col("value")
    log_values = convert(readings, catalog).select(
        *MONITOR,
        F.when(
            F.col("valid_time") & (value > 0) & is_finite(value), F.log(value)
        ).alias("log"),
        F.expr("try_cast(substring(time_local, 1, 2) AS int) DIV 3 AS part"),
    )
    diurnal = (
        f"avg(IF(part = {i}, log, NULL)) - avg(log) AS {name}"
        for i, name in enumerate(_TIME_OF_DAY_COLUMNS)
    )
    stats = log_values.groupBy(*MONITOR).agg(
        *map(F.expr, ("avg(log) AS mean", "stddev_pop(log) AS spread", *diurnal))
    )
    monitors = materialize(stats, "monitor-summaries")
    parameter_means = monitors.groupBy("parameter_code").agg(
        F.avg("mean").alias("typical")
    )
    # Treat ozone separately: it is depleted near sources, where other pollutants are elevated.
    centered = join_skewed_lookup(
        monitors, parameter_means, ["parameter_code"]
    ).withColumns(
        {
            "level": F.expr("mean - typical"),
            "is_ozone": (F.col("parameter_code") == OZONE).cast("double"),
        }
    )
    monitor_cols = ["level", "spread", *_TIME_OF_DAY_COLUMNS]
    site_aggs = {
        f"site_{kind}_{name}": f"avg(IF(is_ozone = {flag}, {name}, NULL))"
        for flag, kind in enumerate(("other", "ozone"))
        for name in monitor_cols
    }
    site_features = centered.groupBy("site_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in site_aggs.items())
    )
    # Round to six decimals to remove floating-point noise from summation order and keep the model reproducible.
    features = ", ".join(
        f"round(coalesce({col}, 0), 6)"
        for col in ("typical", "is_ozone", *monitor_cols, *site_aggs)
    )
    enriched = join_skewed_lookup(centered, site_features, ["site_id"])
    return enriched.selectExpr(*MONITOR, f"array({features}) AS features")


def propose_objectives(
    features: DataFrame, objectives: DataFrame, held_out: Column
) -> DataFrame:
    """Train a random forest and predict objectives for monitors that are unlabelled or ``held_out`` for evaluation.

    Each distinct objective in the training set is a class. Tree depth scales so that every class can have a leaf.
    """
    monitors = with_objective(features, objectives).withColumnRenamed(
        "monitor_objective", "known_objective"
    )
    monitors = materialize(monitors, "monitor-features").withColumn(
        "features", array_to_vector("features")
    )
    needs_prediction = held_out | F.isnull("known_objective")
    training = monitors.filter(~needs_prediction)
    to_predict = monitors.filter(needs_prediction)
    distinct_objectives = training.select(
        F.lit(0).alias("all"), "known_objective"
    ).distinct()
    indexed = number_rows(distinct_objectives, ["all"], ["known_objective"])
    classes = materialize(
        indexed.selectExpr("known_objective", "double(row_no - 1) AS label"),
        "objective-classes",
    )
    if (n_classes := classes.count()) > 1:
        labelled = (
            join_skewed_lookup(training, classes, ["known_objective"])
            .withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
            )
            .repartition(get_shuffle_partitions(features.sparkSession), *MONITOR)
            .sortWithinPartitions(*MONITOR)
        )
        depth = max(7, math.ceil(math.log2(n_classes)) + 3)
        forest = RandomForestClassifier(
            numTrees=30,
            maxDepth=depth,
            impurity="entropy",
            minInstancesPerNode=2,
            seed=0,
        )
        to_predict = forest.fit(labelled).transform(to_predict)
    else:
        to_predict = to_predict.withColumn("prediction", F.lit(0.0))
    decoded = join_skewed_lookup(
        to_predict,
        classes.toDF("predicted_objective", "prediction"),
        ["prediction"],
        "left",
    )
    return decoded.select(*MONITOR, "known_objective", "predicted_objective")


def objective_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict objectives for hourly monitors. Sites whose ID ends in 0 or 1 are held out for evaluation."""
    tables = Tables(spark, data_dir)
    features = monitor_features(tables.readings(Period.HOURLY), tables.catalog())
    return propose_objectives(
        features, tables.objectives(), F.substring("site_id", -1, 1).isin("0", "1")
    )
