"""Fare prediction and ride anomaly detection.

Bookings contain fares and distances that are off by orders of magnitude. Both models therefore
use medians, which are robust to these outliers and which Spark can approximate in one pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    ln,
    log2,
    map_from_entries,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lakeworks.functions.times import MICROS_PER_SECOND, micros_between
from lakeworks.operators.joins import LookupTable
from lakeworks.plans.rides.bookings import distance_km, has_route
from lakeworks.workspace import materialize

_BANDS_PER_DOUBLING = 3
# Pseudo-count of rides with no surcharge, used to shrink each hourly surcharge factor towards 1.
_MIN_RIDES_FOR_MEDIAN = 3
_QUANTILE_ACCURACY = 1_000

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_LOG_FARE = "ln(if(trip_fare <= 0, 0.001, trip_fare))"
_LOG_MINUTES = "ln(if(duration_minutes <= 0, 0.001, duration_minutes))"
_LOG_KM = "ln(distance_km + 1)"
# Feature name -> (SQL expression, lower bound on its robust standard deviation).
_ANOMALY_FEATURES = {
    "distance": (_LOG_KM, 0.1),
    "fare_for_distance": (f"{_LOG_FARE} - {_LOG_KM}", 0.1),
    "fare_for_duration": (f"{_LOG_FARE} - {_LOG_MINUTES}", 0.1),
    "speed": (f"{_LOG_KM} - {_LOG_MINUTES}", 0.1),
    "rating": ("double(rating_by_customer)", 1.0),
    "rating_gap": ("double(rating_by_customer) - customer_rating_by_driver", 1.0),
}


def quote_fares(bookings: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit tariffs on rides before ``cutoff_date`` and predict fares for rides on or after it.

    A tariff is a per-currency linear model (base fare plus price per kilometre), multiplied by a
    distance band factor and an hourly surcharge. The band factor corrects for nonlinearity, such
    as a drop-off recorded at (0, 0). Unseen currencies fall back to the median coefficients.
    """
    rides = bookings.filter(
        has_route() & F.expr("trip_fare > 0 AND currency_code IS NOT NULL")
    ).withColumns({"km": distance_km(), "hour": hour("pickup_timestamp")})
    rides = rides.withColumn("band", floor(log2(col("km") + 1) * _BANDS_PER_DOUBLING))
    is_training = col("pickup_timestamp") < cutoff_date
    tariffs = materialize(_fit_tariffs(rides.filter(is_training)))
    coefficients = ["base_fare", "per_km"]
    fallback = tariffs.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in coefficients)
    )

    factor = coalesce(try_element_at("factors", "band"), lit(1.0))
    surcharge = coalesce(try_element_at("surcharges", "hour"), lit(1.0))
    predicted_fare = (col("base_fare") + col("per_km") * col("km")) * factor * surcharge
    return (
        LookupTable(tariffs, ["currency_code"])
        .join(rides.filter(~is_training))
        .fillna(fallback.fillna(0.0).first().asDict())
        .withColumn("predicted_fare", predicted_fare)
        .select(
            "booking_id",
            "pickup_timestamp",
            "currency_code",
            "trip_fare",
            "predicted_fare",
        )
    )


def _fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit per-currency tariffs by weighted least squares on median fares per hour and band."""
    buckets = rides.groupBy("currency_code", "hour", "band").agg(
        count("*").alias("rides"),
        avg("km").alias("km"),
        percentile_approx("trip_fare", 0.5, _QUANTILE_ACCURACY)
        .cast("double")
        .alias("fare"),
    )
    # Errors are relative. Dividing by fare and distance keeps outliers from skewing the fit.
    weight = col("rides") / (col("fare") * F.pow(col("km") + 1, 2))
    currency_window = Window.partitionBy("currency_code")

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value).over(currency_window) / F.sum(weight).over(
            currency_window
        )

    km, fare = col("km"), col("fare")
    variance = greatest(
        weighted_avg(km * km) - weighted_avg(km) * weighted_avg(km), lit(0.01)
    )
    per_km = greatest(
        (weighted_avg(km * fare) - weighted_avg(km) * weighted_avg(fare)) / variance,
        lit(0.0),
    )
    base_fare = greatest(weighted_avg(fare) - per_km * weighted_avg(km), lit(0.0))
    fitted = buckets.withColumns({"per_km": per_km, "base_fare": base_fare})

    ratio = F.expr("try_divide(fare, base_fare + per_km * km)")
    band_window, hour_window = (
        Window.partitionBy("currency_code", name) for name in ("band", "hour")
    )
    factor = percentile(ratio, 0.5, col("rides")).over(band_window)
    log_residual = least(greatest(ln(ratio / col("factor")), lit(-1)), lit(1))
    smoothed_count = F.sum("rides").over(hour_window) + _MIN_RIDES_FOR_MEDIAN
    surcharge = exp(
        F.sum(col("rides") * log_residual).over(hour_window) / smoothed_count
    )
    return (
        fitted.withColumn("factor", factor)
        .withColumn("surcharge", surcharge)
        .groupBy("currency_code", "base_fare", "per_km")
        .agg(
            map_from_entries(collect_set(struct("band", "factor"))).alias("factors"),
            map_from_entries(collect_set(struct("hour", "surcharge"))).alias(
                "surcharges"
            ),
        )
    )


def compute_anomaly_scores(bookings: DataFrame) -> DataFrame:
    """Compute an anomaly score for each ride from its fare, distance, duration and ratings.

    Most features are ratios, so an otherwise typical fare is anomalous on a very short trip. Each
    feature is converted to an absolute robust z-score within the ride's currency.
    ``anomaly_score`` is the L2 norm of the z-scores and ``main_signal`` names the largest. Nulls
    contribute 0, whereas invalid values, such as a negative fare, are treated as extreme.
    """
    minutes = micros_between("pickup_timestamp", "drop_timestamp") / (
        60 * MICROS_PER_SECOND
    )
    rides = bookings.withColumns(
        {"distance_km": distance_km(), "duration_minutes": minutes}
    )
    rides = rides.withColumns(
        {name: F.expr(expr) for name, (expr, _) in _ANOMALY_FEATURES.items()}
    )
    quartiles = rides.groupBy("currency_code").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
                f"usual_{name}"
            )
            for name in _ANOMALY_FEATURES
        )
    )
    z_scores = {
        name: _robust_z_score(name, min_stddev)
        for name, (_, min_stddev) in _ANOMALY_FEATURES.items()
    }
    top_feature = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in _ANOMALY_FEATURES
        )
    )
    return (
        LookupTable(materialize(quartiles), ["currency_code"])
        .join(rides)
        .withColumns(z_scores)
        .select(
            *("booking_id", "customer_id", "driver_id", "pickup_timestamp"),
            *("currency_code", "trip_fare", "distance_km", "duration_minutes"),
            sqrt(sum(F.pow(name, 2) for name in _ANOMALY_FEATURES)).alias(
                "anomaly_score"
            ),
            when(top_feature["size"] > 0, top_feature["name"]).alias("main_signal"),
        )
    )


def compute_review_yield(scores: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Compute precision and recall against confirmed fraud at each integer ``min_score``.

    ``hit_rate`` (precision) is the share of rides scoring at least ``min_score`` whose booking id
    has a confirmed case, and ``recall`` is the share of all confirmed rides that they cover. Rides
    without a case are unlabelled, not known to be legitimate.
    """
    confirmed = (
        fraud_cases.select("booking_id")
        .dropna()
        .distinct()
        .withColumn("case", lit(True))
    )
    labelled = LookupTable(materialize(confirmed), ["booking_id"]).join(scores)
    buckets = labelled.groupBy(floor("anomaly_score").alias("min_score"))
    buckets = buckets.agg(count("*").alias("rides"), count("case").alias("frauds"))
    cumulative_window = Window.orderBy(desc("min_score"))
    rides, frauds = (
        F.sum(name).over(cumulative_window) for name in ("rides", "frauds")
    )
    return buckets.select(
        "min_score",
        rides.alias("rides"),
        frauds.alias("frauds"),
        (frauds / rides).alias("hit_rate"),
        try_divide(frauds, F.sum("frauds").over(Window.partitionBy())).alias("recall"),
    )


def _robust_z_score(feature: str, min_stddev: float) -> Column:
    q1, median, q3 = (col(f"usual_{feature}")[index] for index in range(3))
    robust_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(min_stddev))
    return coalesce(F.abs(col(feature) - median) / robust_stddev, lit(0.0))
