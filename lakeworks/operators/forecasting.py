"""Top-down forecasting of many daily time series with shared seasonality.

The series for a single machine or country is too noisy to estimate seasonality from. The trend,
day-of-week effect and month-start effect are therefore fitted to the total of all series, and each
series is forecast as its share of that common curve.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from lakeworks.workspace import materialize

_HALF_LIFE_DAYS = 240
# If no series has rows for longer than this, further days count as missing data, not zero activity.
_MAX_GAP_DAYS = 28
_MIN_DAYS_FOR_TREND = 56
_MONTH_START_DAYS = 3
# Days with a residual above this multiple of the mean, such as holiday peaks, are downweighted.
_OUTLIER_THRESHOLD = 2.0
# A daily value this many times the series median is as likely to be a data error as a real spike.
_SPIKE_FACTOR = 10
_FIT_ITERATIONS = 12


def forecast_daily(df: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Forecast the sum of ``value`` per ``series`` and ``date``.

    The model is fitted on all days before ``start_date``, with exponentially decaying weights. Each
    series seen before that date gets ``horizon_days`` rows of ``series``, ``date``, ``forecast``
    and, for comparison, the ``actual`` sum, which is 0 on dates without rows.
    """
    grouped = df.groupBy("series", datediff("date", lit(start_date)).alias("day"))
    daily_df = grouped.agg(F.sum("value").alias("actual")).filter("actual IS NOT NULL")
    daily_df = materialize(
        daily_df.withColumn("value", _robust_weight(col("actual").cast("double")))
    )
    history_df = daily_df.filter("day < 0")
    totals = dict(history_df.groupBy("day").sum("value").collect()) or {-1: 0.0}

    last_day = max(totals)
    train_days = np.unique(
        np.add.outer(list(totals), range(_MAX_GAP_DAYS + 1)).clip(max=last_day)
    )
    observed = np.array([totals.get(day, 0.0) for day in train_days])
    weights = 0.5 ** ((last_day - train_days) / _HALF_LIFE_DAYS)
    curve = _forecast_shared_curve(
        start_date, train_days, observed, weights, np.arange(horizon_days)
    )

    weight = F.pow(0.5, (last_day - col("day")) / _HALF_LIFE_DAYS)
    levels_df = history_df.groupBy("series").agg(
        F.sum(weight * col("value")).alias("level")
    )
    return (
        levels_df.select(
            "series", "level", posexplode(lit(curve)).alias("day", "curve")
        )
        .join(
            daily_df.filter(col("day").between(0, horizon_days - 1)),
            ["series", "day"],
            "left",
        )
        .select(
            "series",
            date_add(lit(start_date), col("day")).alias("date"),
            coalesce("actual", lit(0)).alias("actual"),
            (col("level") / float(weights.sum()) * col("curve")).alias("forecast"),
        )
    )


def _robust_weight(value: Column) -> Column:
    """Shrink a daily value toward its series' historical median; larger spikes shrink more."""
    past_magnitude = when(col("day") < 0, F.abs(value))
    median = percentile_approx(past_magnitude, 0.5).over(Window.partitionBy("series"))
    spike_ratio = zeroifnull(try_divide(value, _SPIKE_FACTOR * median))
    weight = 1 / (1 + F.pow(spike_ratio, 4))
    return weight * value + (1 - weight) * median


def _forecast_shared_curve(
    origin: date,
    train_days: np.ndarray,
    observed: np.ndarray,
    weights: np.ndarray,
    forecast_days: np.ndarray,
) -> np.ndarray:
    """Forecast the total on ``forecast_days`` as a multiple of its weighted historical mean.

    Days are offsets from ``origin``. The model multiplies a linear trend by a day-of-week factor
    and a month-start factor. Each component is refitted in turn with the others held fixed.
    """
    mean = np.average(observed, weights=weights)
    if mean <= 0:
        return np.ones(len(forecast_days))
    days = np.concatenate([train_days, forecast_days])
    dates = np.datetime64(origin) + days
    days_into_month = (dates - dates.astype("datetime64[M]")).astype(int)
    calendar_features = [days % 7, (days_into_month < _MONTH_START_DAYS).astype(int)]
    train = slice(len(train_days))
    normalized = np.maximum(observed / mean, 0)
    factors = np.ones((len(calendar_features), len(days)))
    trend = np.ones(len(days))
    fit_weights = weights
    for _ in range(_FIT_ITERATIONS):
        for index, categories in enumerate(calendar_features):
            baseline = (trend * factors.prod(axis=0) / factors[index])[train]
            # Additive smoothing with half an average day keeps a rare category's factor near 1.
            actual = (
                np.bincount(
                    categories[train], fit_weights * normalized, categories.max() + 1
                )
                + 0.5
            )
            expected = (
                np.bincount(
                    categories[train], fit_weights * baseline, categories.max() + 1
                )
                + 0.5
            )
            factors[index] = (actual / expected)[categories]
        seasonal = factors.prod(axis=0)
        if len(train_days) >= _MIN_DAYS_FOR_TREND:
            coeffs = np.polyfit(
                train_days,
                normalized / seasonal[train],
                1,
                w=np.sqrt(fit_weights * seasonal[train]),
            )
            trend = np.maximum(np.polyval(coeffs, days), 0)
        residuals = np.abs(normalized / seasonal[train] - trend[train]) * np.sqrt(
            seasonal[train]
        )
        outlier_cutoff = _OUTLIER_THRESHOLD * max(residuals.mean(), 1e-9)
        fit_weights = weights * outlier_cutoff / np.maximum(residuals, outlier_cutoff)
    return (trend * seasonal)[len(train_days) :]
