"""Forecast each counter's daily volume as a baseline for detecting demand anomalies."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainsight.functions.numbers import safe_ratio
from mainsight.session import materialize

HORIZON_DAYS = 14
MIN_TRAINING_DAYS = 28

# Days outside these multiples of the median are outliers (misreadings or incidents) and are excluded from the trend.
_USUAL_RANGE = (0.5, 2.0)
_SERIES_KEY = ["point_code", "channel"]


def forecast_daily_volume(
    volumes: DataFrame,
    first_day: date,
    horizon_days: int = HORIZON_DAYS,
    min_training_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Return predicted and, where available, actual volumes for `horizon_days` days starting at `first_day`.

    Only earlier days are used for training. A prediction is the counter's median volume for the day type (working
    day or weekend) multiplied by its linear trend. Using medians and excluding outliers from the trend makes the
    forecast robust to spikes and resets. `volumes` has one row per counter and day, so group sizes are bounded by
    the number of calendar days.
    """
    volumes = materialize(volumes.select(*_SERIES_KEY, "reading_day", "day_volume"))
    is_weekend = F.weekday("reading_day") >= 5
    day_offset = F.datediff("reading_day", F.lit(first_day))
    training_data = (
        volumes.filter((F.col("reading_day") < first_day) & (F.col("day_volume") >= 0))
        .repartition(*_SERIES_KEY)
        .withColumn(
            "level",
            F.median("day_volume").over(Window.partitionBy(*_SERIES_KEY, is_weekend)),
        )
    )
    ratio_to_median = safe_ratio(F.col("day_volume"), F.col("level"))
    inlier_ratio = F.when(ratio_to_median.between(*_USUAL_RANGE), ratio_to_median)
    models = (
        training_data.groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("training_days"),
            F.min_by("level", is_weekend).alias("working_level"),
            F.max_by("level", is_weekend).alias("weekend_level"),
            F.regr_intercept(inlier_ratio, day_offset).alias("intercept"),
            F.regr_slope(inlier_ratio, day_offset).alias("slope"),
        )
        .filter(F.col("training_days") >= min_training_days)
    )
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    level = F.when(is_weekend, F.col("weekend_level")).otherwise(F.col("working_level"))
    trend = _clamp(
        F.coalesce(F.col("intercept") + F.col("slope") * day_offset, F.lit(1.0)),
        *_USUAL_RANGE,
    )
    return (
        models.withColumn("reading_day", F.explode(forecast_dates))
        .join(volumes, [*_SERIES_KEY, "reading_day"], "left")
        .select(
            *_SERIES_KEY,
            "reading_day",
            (level * trend).alias("predicted_volume"),
            F.col("day_volume").alias("actual_volume"),
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
