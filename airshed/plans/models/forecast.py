"""Short-term ozone forecasting from each site's lagged readings."""

import datetime
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.catalog import OZONE
from airshed.functions.times import hour_number, hour_of_day, hour_start
from airshed.functions.units import Unit
from airshed.functions.values import is_finite
from airshed.operators.series import hourly_site_means
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables

# Ambient ozone stays below this, so the model treats higher readings as spikes and clips them to this value.
_MAX_PLAUSIBLE_PPB = 200.0
_RIDGE_PENALTY = 0.05


def with_lag_features(site_hours: DataFrame, horizon: int) -> DataFrame:
    """Add lag features as of ``horizon`` hours earlier, dropping site-hours with no reading at that lag."""

    def rolling_mean(column: Column, max_lag: int, min_lag: int) -> Column:
        return F.avg(column).over(
            Window.partitionBy("site_id")
            .orderBy("hour_no")
            .rangeBetween(-max_lag, -min_lag)
        )

    value = F.col("value")
    seasonal_lag = 24 * math.ceil(horizon / 24)
    return site_hours.select(
        "site_id",
        "hour_no",
        value.alias("actual_ppb"),
        rolling_mean(value, horizon, horizon).alias("earlier_ppb"),
        rolling_mean(_clip_to_plausible_range(value), horizon + 23, horizon).alias(
            "recent_level"
        ),
        rolling_mean(_clip_to_plausible_range(value), seasonal_lag, seasonal_lag).alias(
            "day_before"
        ),
    ).filter("earlier_ppb IS NOT NULL")


def forecast_ozone(
    ozone_ppb: DataFrame, start_date: datetime.date, horizon: int = 6
) -> DataFrame:
    """Train on the hours before ``start_date`` and forecast those from then on, ``horizon`` hours ahead.

    The change from the lagged reading is modelled as a linear function of that reading, the site's 24-hour rolling
    mean and the same hour a day before, with separate coefficients for each hour of the day. Without training data,
    this falls back to a persistence forecast (no change).
    """
    lagged_ppb = _clip_to_plausible_range(F.col("earlier_ppb"))
    examples = materialize(
        with_lag_features(
            hourly_site_means(ozone_ppb.filter(is_finite(F.col("value")))), horizon
        ),
        "examples",
    )
    examples = examples.withColumns(
        {
            "situation": hour_of_day(F.col("hour_no"))
            + 24 * F.isnull("day_before").cast("int"),
            "constant": F.lit(1.0),
            "earlier": lagged_ppb,
            "day_before": F.coalesce("day_before", F.lit(0.0)),
            "label": _clip_to_plausible_range(F.col("actual_ppb")) - lagged_ppb,
        }
    )
    start_hour = hour_number(F.lit(start_date), 0)
    # The first forecast is issued `horizon` hours before the start date, so end training there to avoid data leakage.
    train_df = examples.filter(F.col("hour_no") <= start_hour - horizon)
    test_df = examples.filter(F.col("hour_no") >= start_hour)
    scored_df = (
        test_df.withColumn("prediction", F.lit(0.0))
        if train_df.isEmpty()
        else _build_pipeline().fit(train_df).transform(test_df)
    )
    return scored_df.select(
        "site_id",
        hour_start(F.col("hour_no")).alias("dateon"),
        "actual_ppb",
        "earlier_ppb",
        _clip_to_plausible_range(lagged_ppb + F.col("prediction")).alias(
            "forecast_ppb"
        ),
    )


def _clip_to_plausible_range(ppb: Column) -> Column:
    return F.least(F.greatest(ppb, F.lit(0.0)), F.lit(_MAX_PLAUSIBLE_PPB))


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCol="situation", outputCol="one_hot", handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=["constant", "earlier", "recent_level", "day_before"],
                outputCol="predictors",
            ),
            Interaction(inputCols=["one_hot", "predictors"], outputCol="features"),
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        ]
    )


def ozone_six_hour_forecast(
    spark: SparkSession, data_dir: str, first_year: int = 2012
) -> DataFrame:
    """Train on the years before ``first_year`` and return each site's six-hour ozone forecasts with the actuals."""
    ozone = Tables(spark, data_dir).concentrations(Period.HOURLY, OZONE, unit=Unit.PPB)
    return forecast_ozone(ozone, datetime.date(first_year, 1, 1))
