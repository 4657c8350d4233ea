"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import date

from lakeworks.operators.intervals import daily_concurrency
from lakeworks.operators.profiling import find_duplicate_keys
from lakeworks.plans.atm import machines
from lakeworks.plans.atm import reports as atm_reports
from lakeworks.plans.atm.transactions import TRANSACTION_SCHEMA
from lakeworks.plans.clicks import audience, conversion, pages
from lakeworks.plans.clicks.messages import messages_to_actions
from lakeworks.plans.retail.delivery import estimate_lateness_losses
from lakeworks.plans.rides import changes, customers, drivers, models, places, reports
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA
from lakeworks.streaming.health import compute_partition_health
from lakeworks.streaming.topics import MESSAGE_SCHEMA
from tests.plans.test_clicks import PRESS, VISIT, click, march
from tests.plans.test_retail import invoice
from tests.plans.test_rides import make_change_log_df, make_booking
from tests.support.builders import assert_rows, parse_utc, make_messages_df, table


def make_transactions_df(spark, *rows):
    """Build March 2024 transactions for one ATM from (day, hour, extra columns) tuples."""
    defaults = {"atm_id": "7", "year": 2024, "month": "March"}
    return table(
        spark,
        TRANSACTION_SCHEMA,
        [dict(defaults, day=d, hour=h, **c) for d, h, c in rows],
    )


def rides(spark, *rows):
    """Build bookings from (person ID, pickup time) tuples, using the ID for both customer and driver."""
    records = [
        dict(make_booking("id", time, driver=person_id), customer_id=person_id)
        for person_id, time in rows
    ]
    return table(spark, BOOKING_SCHEMA, records)


def test_outage_spans_hours_without_status_and_ends_at_mixed_status_hour(spark):
    inactive = {"atm_status": "Inactive"}
    active = {"atm_status": "Active"}
    rows = [
        (1, 1, inactive),
        (1, 1, inactive),
        (1, 3, {}),
        (1, 5, inactive),
        (1, 6, inactive),
        (1, 6, active),
    ]
    expected = [
        ("7", march("01 01:00"), march("01 05:00"), 2, 3, march("01 06:00")),
        ("7", march("02 00:00"), march("02 00:00"), 1, 1, None),
    ]
    assert_rows(
        machines.outage_episodes(make_transactions_df(spark, *rows, (2, 0, inactive))),
        expected,
    )


def test_address_history_versions_reverted_location_and_ignores_invalid_coordinates(
    spark,
):
    latitudes = [(1, 5.0), (2, 999.0), (3, 5.0), (3, 6.0), (4, 6.0), (5, 5.0)]
    transactions_df = make_transactions_df(
        spark, *((day, 0, {"atm_lat": lat, "atm_lon": 0.0}) for day, lat in latitudes)
    )
    expected = [
        ("7", 1, 5, 0, march("01"), march("04")),
        ("7", 2, 6, 0, march("04"), march("05")),
        ("7", 3, 5, 0, march("05"), None),
    ]
    assert_rows(machines.address_history(transactions_df), expected)


def test_peak_hours_derive_weekend_from_date_and_break_ties_by_earliest_hour(spark):
    friday_to_monday = [(1, 23), (2, 0), (3, 23), (3, 23), (4, 5)]
    transactions_df = make_transactions_df(
        spark, *((*time, {"weekday": "Sunday"}) for time in friday_to_monday)
    )
    expected = [("7", "workday", 2, 5, 1), ("7", "weekend", 3, 23, 2)]
    assert_rows(atm_reports.peak_hours(transactions_df), expected)


def test_fault_notices_count_rows_with_invalid_timestamps(spark):
    notice = {"message_code": "007"}
    transactions_df = make_transactions_df(
        spark, (1, 25, notice), (2, 3, notice | {"atm_status": "Inactive"}), (3, 0, {})
    )
    expected = [(None, "007", 2, 1, 1, march("02 03:00"), march("02 03:00"))]
    assert_rows(atm_reports.fault_notices(transactions_df), expected)


def test_growth_trend_fills_missing_days_and_does_not_flag_ties_as_record_highs(spark):
    days = ["01", "01", "07 23:59:59", "08", "08"]
    trend_df = reports.compute_growth_trend(
        rides(spark, *((1, f"2024-03-{day}") for day in days))
    )
    expected = [
        (1, 2, 2, 2, True),
        *((day, 0, 2, 2 / day, False) for day in range(2, 7)),
    ]
    expected += [(7, 1, 3, 3 / 7, False), (8, 2, 5, 3 / 7, False)]
    assert_rows(
        trend_df, [(date(2024, 3, day), *metrics) for day, *metrics in expected]
    )


def test_retention_cohorts_use_calendar_months(spark):
    pickups = [
        (1, "2023-12-31 23:59:59"),
        (1, "2024-01-01"),
        (1, "2024-01-31"),
        (2, "2023-12-01"),
    ]
    cohorts_df = customers.build_retention_cohorts(
        rides(spark, *pickups, (None, "2024-01-01"))
    )
    assert_rows(
        cohorts_df, [(date(2023, 12, 1), 0, 2, 2, 1), (date(2023, 12, 1), 1, 1, 2, 0.5)]
    )


def test_gap_of_exactly_four_hours_does_not_end_shift(spark):
    times = ["01 22:00", "02 02:00", "02 06:00:01"]
    shifts_df = drivers.sessionize_shifts(
        rides(spark, *((1, f"2024-03-{time}") for time in times))
    )
    first, second, third = map(march, times)
    assert_rows(shifts_df, [(1, first, second, 2), (1, third, third, 1)])


def test_hotspots_merge_diagonally_but_not_across_sparse_cells(spark):
    coordinates = (
        [(0.5, 0.5)] * 3 + [(1.5, -0.5)] * 3 + [(0.5, 1.5)] * 2 + [(0.5, 2.0)] * 3
    )
    bookings_df = table(
        spark,
        BOOKING_SCHEMA,
        [dict(pickup_lat=lat, pickup_lon=lon) for lat, lon in coordinates],
    )
    expected = [(0, 0, 2, 6, 0.5, 1.5, -0.5, 0.5), (0, 2, 1, 3, 0.5, 0.5, 2, 2)]
    assert_rows(places.find_pickup_hotspots(bookings_df, cells_per_degree=1), expected)


def test_adjacent_intervals_are_not_concurrent(spark):
    intervals = [
        ("01 08:00", "01 09:00"),
        ("01 09:00", "04"),
        *[("03 10:00", "03 11:00")] * 2,
    ]
    records = [(march(start), march(end)) for start, end in [*intervals, ("09", "09")]]
    concurrency_df = daily_concurrency(
        table(spark, "a timestamp, b timestamp", records), "a", "b"
    )
    expected = [(1, 2, 1, "01 08:00"), (2, 1, 1, "02"), (3, 3, 3, "03 10:00")]
    assert_rows(
        concurrency_df,
        [(date(2024, 3, d), n, peak, march(time)) for d, n, peak, time in expected],
    )


def test_review_yield_deduplicates_fraud_cases_per_booking(spark):
    rows = [("a", 9.0), (None, 9.9), ("b", 2.0), ("c", 1.9)]
    scores_df = table(spark, "booking_id string, anomaly_score double", rows)
    cases_df = table(
        spark, "booking_id string", [("a",), ("a",), ("B",), ("c",), (None,)]
    )
    expected = [(9, 2, 1, 0.5, 0.5), (2, 3, 1, 1 / 3, 0.5), (1, 4, 2, 0.5, 1)]
    assert_rows(models.compute_review_yield(scores_df, cases_df), expected)


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = (
        [("copy", None)] * 2
        + [("reused", None), ("reused", 1), ("once", 1)]
        + [(None, 1)] * 2
    )
    duplicates_df = find_duplicate_keys(
        table(spark, "id string, value int", rows), "id"
    )
    assert_rows(duplicates_df, [("copy", 2, 1), ("reused", 2, 2)])


def test_counts_only_fields_changed_since_previous_version(spark):
    entries = [
        (n, make_booking("a", "2024-03-01", tip))
        for n, tip in enumerate([1, 1, None, 2], start=1)
    ]
    assert_rows(
        changes.count_changed_fields(make_change_log_df(spark, *entries * 2)),
        [("tip_amount", 2, 1)],
    )


def test_conversion_rate_can_exceed_one_and_is_null_without_visits(spark):
    events = [
        (VISIT | PRESS, 1),
        (PRESS, 1),
        (PRESS, None),
        (VISIT | {"is_page_view": "no"}, 3),
    ]
    actions_df = messages_to_actions(
        make_messages_df(spark, *(click("04 10:00", *event) for event in events))
    )
    expected = [(1, 1, 2, 2), (None, 0, 1, None), (3, 0, 0, None)]
    assert_rows(conversion.conversion_rates(actions_df, "customer_id"), expected)


def test_funnel_allows_simultaneous_steps_but_not_out_of_order_or_cross_day_steps(
    spark,
):
    clicks = [click("04 10:00", VISIT | PRESS, 1), click("04 23:59", VISIT | PRESS, 2)]
    clicks += [
        click("04 10:00", PRESS, 3),
        click("04 10:01", VISIT, 3),
        click("04 10:00", {}, 4),
    ]
    bookings_df = rides(
        spark, (1, "2024-03-04 10:00"), (2, "2024-03-05"), (3, "2024-03-04 11:00")
    )
    funnel_df = conversion.daily_funnel(
        messages_to_actions(make_messages_df(spark, *clicks)), bookings_df
    )
    assert_rows(funnel_df, [(date(2024, 3, 4), 4, 3, 2, 1)])


def test_profiles_include_customers_with_only_rides_or_only_clicks(spark):
    clicks = [
        click("04 10:00", {"OS_version": os_name}, 2) for os_name in ("iOS", "Android")
    ]
    actions_df = messages_to_actions(
        make_messages_df(spark, *clicks, click("04 11:00", PRESS, 2))
    )
    expected = [
        (1, 1, 1, march("01"), march("01"), 0, 0, None, None),
        (2, 0, 0, None, None, 3, 1, march("04 11:00"), "android"),
    ]
    assert_rows(
        audience.customer_profiles(rides(spark, (1, "2024-03-01")), actions_df),
        expected,
    )


def test_engagement_excludes_scroll_at_exact_end_of_view(spark):
    views = [("10:00", "a"), ("10:30", "b"), ("11:01", "a"), ("11:01", "b")]
    clicks = [
        click(f"04 {time}", {"page_id": page, "is_page_view": "yes"})
        for time, page in views
    ]
    clicks += [
        click("04 10:30", {"page_id": page, "is_scroll_down": "YES"}) for page in "ab"
    ]
    expected = [("a", 2, 1, 0, 900), ("b", 2, 1, 1, None)]
    assert_rows(pages.engagement(make_messages_df(spark, *clicks * 2)), expected)


def test_engagement_ignores_duplicate_and_malformed_clicks(spark, many_tasks):
    view = {"is_page_view": "yes"}
    scroll = {"is_scroll_down": "yes"}
    events = [
        ("04 23:50", "a", view),
        ("05 00:05", "a", scroll),
        ("05 00:10", "", view | scroll),
    ]
    events += [("05 00:10", "b", view | scroll), ("05 00:15", "never viewed", scroll)]
    clicks = [click(time, flags | {"page_id": page}) for time, page, flags in events]
    valid_click = click("04 23:55", view | scroll | {"page_id": "a"})
    # The malformed payloads are synthetic.
    malformed = [
        valid_click | {field: None} for field in ("customer_id", "page_id", "timestamp")
    ]
    malformed += [valid_click | {"timestamp": "soon"}, b'{"customer_id": 1', b"", None]
    expected = [("a", 1, 1, 1, 1200), ("", 1, 1, 0, 0), ("b", 1, 1, 1, None)]
    assert_rows(
        pages.engagement(make_messages_df(spark, *clicks * 2, *malformed)), expected
    )
    assert_rows(pages.engagement(make_messages_df(spark, *malformed)), [])
    assert_rows(pages.engagement(make_messages_df(spark)), [])


def test_partition_health_counts_offset_gaps_and_excludes_null_keys(spark):
    messages = [(3, None, b""), (4, None, None), (9, b"key", b"{}")]
    messages_df = table(
        spark,
        MESSAGE_SCHEMA,
        [
            (offset, 0, parse_utc("2024-04-01"), *key_value)
            for offset, *key_value in messages
        ],
    )
    assert_rows(compute_partition_health(messages_df), [(0, 3, 3, 9, 4, 2, 1)])


def test_invoice_is_dropped_exactly_when_allowed_lateness_expires(spark):
    event_times = ["2024-03-31 23:58:59", "2024-03-31 23:59:00", "2024-04-01 00:00:00"]
    midnight_messages_df = make_messages_df(
        spark, *(invoice() | {"timestamp": time} for time in event_times)
    )
    expected = [(0, 2, 2 / 3, 20), (1, 1, 1 / 3, 10), (2, 0, 0, None)]
    assert_rows(estimate_lateness_losses(midnight_messages_df, [0, 1, 2]), expected)
