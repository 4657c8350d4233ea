"""Tests that evaluate models and approximate queries against held-out data or exact results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from lakeworks.operators.forecasting import forecast_daily
from lakeworks.plans.atm import queries as atm
from lakeworks.plans.atm import sql as atm_sql
from lakeworks.plans.atm.models import predict_inactivity_risk
from lakeworks.plans.atm.transactions import (
    TRANSACTION_SCHEMA,
    is_inactive,
    transaction_time,
)
from lakeworks.plans.clicks import queries as clicks
from lakeworks.plans.clicks import sql as clicks_sql
from lakeworks.plans.clicks.messages import messages_to_actions
from lakeworks.plans.clicks.models import predict_booking_intent
from lakeworks.plans.retail import queries as retail
from lakeworks.plans.retail import sql as retail_sql
from lakeworks.plans.rides import models as ride_models
from lakeworks.plans.rides import queries as rides
from lakeworks.plans.rides import sql as rides_sql
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA
from lakeworks.sources.parquet import read_table
from lakeworks.streaming.topics import MESSAGE_SCHEMA
from tests.support.brute_force import exact_pagerank
from tests.support.builders import parse_utc, collect_rows, table
from tests.support.comparison import assert_matches_sql, connect_duckdb


def query_ground_truth(statement: str, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(statement).to_arrow_table().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    assert scores.between(0, 1).all()
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("query", "statement", "estimate", "greatest"),
    [
        (atm.atm_inactive_risk_model, atm_sql.LATER_READINGS, "risk", 1),
        (rides.fare_model, rides_sql.LATER_FARES, "predicted_fare", 1e12),
        (rides.customer_segments, rides_sql.CUSTOMER_HABITS, "segment", 4),
    ],
    ids=["risk", "fare", "segments"],
)
def test_every_edge_case_row_gets_a_prediction_in_range(
    spark, data, query, statement, estimate, greatest
):
    result = query(spark, data["awkward"])
    assert_matches_sql(result.drop(estimate), statement, data["awkward"])
    assert all(0 <= value <= greatest for (value,) in collect_rows(result, estimate))


@pytest.mark.parametrize(
    ("query", "statement", "tables", "allowed"),
    [
        (atm.atm_cash_forecast, atm_sql.DAILY_CASH_DEMAND, "sf0.01", 1.1),
        (atm.atm_cash_forecast, atm_sql.DAILY_CASH_DEMAND, "sf0.1", 1.0),
        (retail.sales_volume_forecast, retail_sql.DAILY_COUNTRY_VOLUME, "sf0.01", 1.15),
        (retail.sales_volume_forecast, retail_sql.DAILY_COUNTRY_VOLUME, "sf0.1", 0.8),
        (atm.atm_cash_forecast, atm_sql.DAILY_CASH_DEMAND, "awkward", math.inf),
        (
            retail.sales_volume_forecast,
            retail_sql.DAILY_COUNTRY_VOLUME,
            "awkward",
            math.inf,
        ),
    ],
    ids=[
        "cash, sparse",
        "cash",
        "sales, sparse",
        "sales",
        "cash, awkward",
        "sales, awkward",
    ],
)
def test_forecast_error_relative_to_mean_baseline(
    spark, data, query, statement, tables, allowed
):
    result = (
        query(spark, data[tables])
        .toDF("series", "date", "actual", "forecast")
        .toPandas()
    )
    daily = query_ground_truth(statement, data[tables])
    history = daily[daily.date < result.date.min()]
    baseline = (
        history.groupby("series").value.sum()
        / (result.date.min() - history.date.min()).days
    )
    actual = result.merge(daily, how="left").value.fillna(0)

    assert len(result) == 28 * len(baseline)
    assert np.allclose(result.actual.astype(float), actual)
    baseline_error = np.linalg.norm(result.series.map(baseline) - actual)
    assert np.linalg.norm(result.forecast - actual) / baseline_error < allowed


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start = date(2024, 1, 1)
    true_values = {
        day: (1_000 + 2 * day) * (2 if day % 7 == 4 else 1) for day in range(-300, 7)
    }
    observed = true_values | {-2: 10**9, 3: 10**9}
    records = [
        ("a", start + timedelta(days=day), value) for day, value in observed.items()
    ]
    df = table(spark, "series string, date date, value bigint", records)
    forecast = [row[-1] for row in sorted(collect_rows(forecast_daily(df, start, 7)))]
    assert forecast == pytest.approx([true_values[day] for day in range(7)], rel=0.06)


def test_forecast_uses_old_history_but_ignores_outlier_dates(spark):
    start = date(2024, 1, 1)
    day_offsets = {
        "old": range(-1_540, -770),
        "new": range(-770, 0),
        "wild": [-700_000],
    }
    records = [
        (name, start + timedelta(days=day), 100)
        for name in day_offsets
        for day in day_offsets[name]
    ]
    df = table(spark, "series string, date date, value bigint", records)
    expected_old = 100 / (1 + 2 ** (770 / 240))
    forecast = dict(collect_rows(forecast_daily(df, start, 1), "series", "forecast"))
    assert forecast == pytest.approx(
        {"old": expected_old, "new": 100 - expected_old, "wild": 0}
    )


def test_inactivity_risk_has_no_label_leakage(spark, data):
    transactions_df = read_table(
        spark, data["sf0.01"], "atm_transactions", TRANSACTION_SCHEMA
    )
    is_holdout = transaction_time() >= date(2023, 10, 1)
    label_overrides = {
        "atm_status": when(is_inactive(), "Active").when(~is_inactive(), "Inactive"),
        "message_code": lit("999"),
        "message_text": lit("changed"),
    }
    altered_df = transactions_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in label_overrides.items()
        }
    )
    before, after = (
        sorted(
            risk
            for (risk,) in collect_rows(
                predict_inactivity_risk(df, date(2023, 10, 1)), "risk"
            )
        )
        for df in (transactions_df, altered_df)
    )
    assert len(set(before)) > 1 and before == pytest.approx(after)


def test_booking_intent_ignores_data_after_cutoff(spark, data):
    cutoff = date(2024, 3, 25)
    actions_df = messages_to_actions(
        read_table(spark, data["sf0.01"], "click_messages", MESSAGE_SCHEMA)
    )
    bookings_df = read_table(spark, data["sf0.01"], "bookings", BOOKING_SCHEMA)
    flipped_df = actions_df.withColumn(
        "is_press", col("is_press") != (col("time") >= cutoff)
    )
    before, after = (
        dict(
            collect_rows(
                predict_booking_intent(*input_dfs, cutoff), "customer_id", "intent"
            )
        )
        for input_dfs in [
            (actions_df, bookings_df),
            (flipped_df, bookings_df.where(col("pickup_timestamp") < cutoff)),
        ]
    )
    assert len(set(before.values())) > 1 and before == pytest.approx(after, rel=1e-4)


def test_fare_quotes_scale_with_distance_except_for_outlier_coordinates(spark):
    def make_booking(km, fare, day):
        route = dict(pickup_lat=0, pickup_lon=0, drop_lat=0, drop_lon=km / 111.2)
        fare_fields = dict(
            trip_fare=Decimal(fare),
            currency_code="EUR",
            pickup_timestamp=parse_utc(day),
        )
        return dict(booking_id=str(km), **route, **fare_fields)

    fares_by_km = {5: 13, 10: 23, 40: 83, 400: 803, 6_000: 23}
    train = [
        make_booking(km, fares_by_km[km], "2024-01-05")
        for km in [*[5, 10, 40, 400] * 20, 6_000]
    ]
    holdout = [make_booking(km, 1, "2024-02-05") for km in fares_by_km]
    quotes_df = ride_models.quote_fares(
        table(spark, BOOKING_SCHEMA, train + holdout), date(2024, 2, 1)
    )
    expected = pytest.approx(
        {str(km): fare for km, fare in fares_by_km.items()}, rel=0.01
    )
    assert dict(collect_rows(quotes_df, "booking_id", "predicted_fare")) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_inactivity_risk_meets_auc_threshold(spark, data, tables):
    result = atm.atm_inactive_risk_model(spark, data[tables]).toPandas()
    assert result.full_date_time.min() >= pd.Timestamp("2023-10-01")
    assert compute_roc_auc(result.risk, result.is_inactive) >= 0.7


@pytest.mark.parametrize(
    ("tables", "required"), [("sf0.01", 0.58), ("sf0.1", 0.65), ("awkward", 0)]
)
def test_booking_intent_meets_auc_threshold(spark, data, tables, required):
    result = clicks.booking_intent_model(spark, data[tables]).toPandas()
    actions = query_ground_truth(clicks_sql.ATTRIBUTABLE_ACTIONS, data[tables])
    known_customers = set(actions.query("moment < '2024-03-25'").customer_id)
    holdout_presses = actions.query(
        "'2024-03-25' <= moment < '2024-04-01' and is_press == True"
    )

    assert sorted(result.customer_id) == sorted(known_customers)
    assert set(result[result.pressed].customer_id) == known_customers & set(
        holdout_presses.customer_id
    )
    assert result.intent.between(0, 1).all()
    if required:
        assert compute_roc_auc(result.intent, result.pressed) >= required


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_fare_quotes_outperform_median_baseline(spark, data, tables):
    result = (
        rides.fare_model(spark, data[tables]).toPandas().astype({"trip_fare": float})
    )
    median_fare = result.groupby("currency_code").trip_fare.transform("median")
    errors = (result.predicted_fare - result.trip_fare).abs()
    assert errors.median() / (median_fare - result.trip_fare).abs().median() <= 0.3


def test_fare_quotes_have_no_label_leakage_and_handle_unseen_currencies(spark, data):
    bookings_df = read_table(spark, data["sf0.001"], "bookings", BOOKING_SCHEMA)
    is_holdout = "pickup_timestamp >= '2024-02-01'"
    currency_expr = expr(
        f"if({is_holdout} AND passenger_count > 1, 'NEW', currency_code)"
    )
    bookings_df = bookings_df.withColumn("currency_code", currency_expr)
    doubled_fares_df = bookings_df.withColumn(
        "trip_fare", expr(f"trip_fare * if({is_holdout}, 2, 1)")
    )
    before, after = (
        sorted(
            fare
            for *_, fare in collect_rows(ride_models.quote_fares(df, date(2024, 2, 1)))
        )
        for df in (bookings_df, doubled_fares_df)
    )
    assert before == pytest.approx(after)
    assert all(0 < fare < math.inf for fare in before)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_customer_segments_are_compact_and_converged(spark, data, tables):
    result = rides.customer_segments(spark, data[tables]).toPandas()
    features = np.column_stack(
        [result.recency_days, result.tipped_share, np.log(result.rides)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() / (
        features**2
    ).sum() <= 0.45


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "awkward"])
def test_recommendations_exclude_seen_pages_and_match_popularity_baseline(
    spark, data, tables
):
    result = clicks.page_recommendations(spark, data[tables]).toPandas()
    views = query_ground_truth(clicks_sql.ATTRIBUTABLE_ACTIONS, data[tables]).query(
        "is_view == True"
    )
    views = views.dropna(subset="page_id")
    train = views.query("moment < '2024-03-25'")
    holdout = views.query("moment >= '2024-03-25'")
    popular_pages = (
        train.groupby("page_id")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    train_pages, holdout_pages, recommendations = (
        pdf.groupby("customer_id").page_id.agg(set) for pdf in (train, holdout, result)
    )

    hits = baseline_hits = 0
    for customer, seen_pages in train_pages.items():
        candidates = [page for page in popular_pages if page not in seen_pages]
        recommended = recommendations.get(customer, set())
        relevant = holdout_pages.get(customer, set())
        assert recommended <= set(candidates) and len(recommended) == min(
            5, len(candidates)
        )
        hits += bool(recommended & relevant)
        baseline_hits += bool(set(candidates[:5]) & relevant)
    assert hits >= 0.95 * baseline_hits


def test_fare_inconsistent_with_distance_gets_high_anomaly_score(spark, data):
    bookings_df = read_table(spark, data["sf0.01"], "bookings", BOOKING_SCHEMA)
    candidates_df = bookings_df.dropna().where(
        "currency_code = 'RUV' AND trip_fare < 500"
    )
    # Synthetic fraud case: an expensive ride with the same pickup and drop-off location.
    zero_distance_cols = {"drop_lat": col("pickup_lat"), "drop_lon": col("pickup_lon")}
    fraud_df = (
        candidates_df.orderBy(desc("trip_fare"))
        .limit(1)
        .withColumns(zero_distance_cols)
    )
    combined_df = bookings_df.union(fraud_df.withColumn("booking_id", lit("fraud")))
    scores = (
        ride_models.compute_anomaly_scores(combined_df)
        .toPandas()
        .set_index("booking_id")
    )

    assert len(scores) == bookings_df.count() + 1
    assert np.isfinite(scores.anomaly_score).all()
    assert scores.anomaly_score.rank(pct=True)["fraud"] > 0.98
    assert scores.main_signal["fraud"] == "fare_for_distance"


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
class TestEstimates:
    def test_active_users(self, spark, data, tables):
        result = clicks.active_users_approx(spark, data[tables])
        exact_rows = (
            connect_duckdb(data[tables]).sql(clicks_sql.EXACT_ACTIVE_USERS).fetchall()
        )
        expected = pytest.approx(
            {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
        )
        assert {row[:-1]: row[-1] for row in collect_rows(result)} == expected

    def test_fare_quantiles(self, spark, data, tables):
        rows = connect_duckdb(data[tables]).sql(rides_sql.SORTED_FARES).fetchall()
        fares_by_group = {(currency, month): fares for currency, month, fares in rows}
        result = rides.fare_quantiles_approx(spark, data[tables])
        for currency, month, n, *estimates in collect_rows(result):
            fares = fares_by_group.pop((currency, month))
            assert n == len(fares)
            for estimate, permille in zip(
                estimates, map(Decimal, (500, 900, 990)), strict=True
            ):
                min_rank = n * (permille - 5) / 1000
                max_rank = n * (permille + 5) / 1000
                assert (
                    estimate
                    in fares[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
                )
        assert not fares_by_group

    def test_frequent_products(self, spark, data, tables):
        exact_counts = dict(
            connect_duckdb(data[tables]).sql(retail_sql.EXACT_PRODUCT_LINES).fetchall()
        )
        total = sum(exact_counts.values())
        result = collect_rows(retail.frequent_products_approx(spark, data[tables]))
        assert {sku for sku in exact_counts if exact_counts[sku] >= 0.005 * total} <= {
            row[0] for row in result
        }
        for sku, estimate, total_lines in result:
            assert exact_counts[sku] >= 0.004 * total and total_lines == total
            assert estimate == pytest.approx(exact_counts[sku], abs=0.001 * total)

    def test_page_importance(self, spark, data, tables):
        transitions = (
            connect_duckdb(data[tables]).sql(clicks_sql.PAGE_TRANSITIONS).fetchall()
        )
        result = clicks.page_importance(spark, data[tables])
        expected = exact_pagerank([transition[:3] for transition in transitions], 0.85)
        assert dict(collect_rows(result, "page_id", "importance")) == pytest.approx(
            expected, rel=1e-4
        )
