"""Tests for loading bookings and applying CDC changes to them and their derived tables."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from lakeworks.operators.merge import UpsertPlan
from lakeworks.plans.rides import changes
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA, CHANGE_SCHEMA
from lakeworks.sources.parquet import stream_parquet
from lakeworks.streaming.sinks import TRIGGER_ONCE
from tests.support.builders import assert_rows, parse_utc, table


def make_booking(booking_id, day, tip=None, driver=1):
    tip = None if tip is None else Decimal(tip)
    return dict(
        booking_id=booking_id,
        pickup_timestamp=parse_utc(day),
        tip_amount=tip,
        driver_id=driver,
    )


def make_change_log_df(spark, *entries):
    records = [
        dict(row, change_id=n, changed_at=parse_utc(f"2024-04-{n:02}"))
        for n, row in entries
    ]
    return table(spark, CHANGE_SCHEMA, records)


def test_merge_can_be_retried_after_crash_between_totals_and_bookings_writes(
    spark, tmp_path
):
    store = changes.BookingStore(spark, str(tmp_path), keep_totals=True)
    bookings = [
        make_booking("moved", "2024-01-31", 2),
        make_booking("kept", "2024-02-05"),
        make_booking("kept", "2024-02-05"),
    ]
    store.load(table(spark, BOOKING_SCHEMA, bookings))
    null_key_change = (3, make_booking(None, "2024-02-01"))
    changes_df = make_change_log_df(
        spark,
        (2, make_booking("moved", "2024-02-01", 3)),
        null_key_change,
        null_key_change,
    )
    with patch.object(UpsertPlan, "apply", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            store.merge(changes_df)

    for _ in range(2):
        store.merge(changes_df)
        assert_rows(
            store.totals.read(), [(date(2024, 2, 1), 1, 3), (date(2024, 2, 5), 2, None)]
        )
    current_df = store.read().select("booking_id", "tip_amount")
    assert_rows(current_df, [("moved", 3), ("kept", None), ("kept", None)])
    assert_rows(store.set_aside().read().select("change_id"), [(3,)])


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    store = changes.BookingStore(spark, str(tmp_path))
    store.load(
        table(
            spark,
            BOOKING_SCHEMA,
            [make_booking(f"b{n}", f"2024-03-0{n}") for n in range(1, 6)],
        )
    )
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("bookings/*-0[345]/part-*")
    }
    for file in unaffected_files:
        file.write_bytes(b"deliberately unreadable")
    store.merge(make_change_log_df(spark, (1, make_booking("b1", "2024-03-02", 5))))
    store.merge(make_change_log_df(spark, (2, make_booking("b1", "2024-03-09", 6))))

    assert len(unaffected_files) == 3 and set(
        tmp_path.glob("bookings/*-0[345]/part-*")
    ) == set(unaffected_files)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    expected = [("b1", 9), *((f"b{n}", n) for n in range(2, 6))]
    assert_rows(
        store.read().selectExpr("booking_id", "day(pickup_timestamp)"), expected
    )


def test_earnings_retract_corrected_rides_and_ignore_stale_changes(spark, tmp_path):
    log_path, output_path, checkpoint = (
        str(tmp_path / name) for name in ("log", "output", "checkpoint")
    )

    def process_changes(*entries):
        make_change_log_df(spark, *entries).write.mode("append").parquet(log_path)
        stream_df = stream_parquet(spark, log_path, CHANGE_SCHEMA)
        changes.start_earnings_stream(
            stream_df, output_path, checkpoint, TRIGGER_ONCE, "day"
        ).awaitTermination()
        return changes.open_earnings_table(spark, output_path, "day").read()

    first_change = (1, make_booking("a", "2024-03-01", 5))
    tipped_df = process_changes(
        first_change, (5, make_booking("b", "2024-03-02"))
    ).filter("total_tips > 0")
    assert_rows(tipped_df, [(1, date(2024, 3, 1), None, 1, 0, 5)])
    corrected = make_booking("a", "2024-03-02", 6, driver=2)
    stale = make_booking("b", "2024-03-09", 9)
    expected = [
        (2, date(2024, 3, 2), None, 1, 0, 6),
        (1, date(2024, 3, 2), None, 1, 0, 0),
    ]
    assert_rows(process_changes(first_change, (2, corrected), (4, stale)), expected)


def test_history_skips_no_op_changes_and_treats_revert_as_new_version(
    spark, many_tasks
):
    tips = [1, 1, None, None, 1, 1, 1, 2]
    entries = [
        (n, make_booking("a", "2024-03-01", tip)) for n, tip in enumerate(tips, start=1)
    ]
    history_df = changes.build_version_history(
        make_change_log_df(spark, *entries, *entries)
    )
    expected = [
        (1, 1, parse_utc("2024-04-03"), False),
        (2, 3, parse_utc("2024-04-05"), False),
        (3, 5, parse_utc("2024-04-08"), False),
        (4, 8, None, True),
    ]
    assert_rows(
        history_df.select("version", "change_id", "valid_to", "is_current"), expected
    )
