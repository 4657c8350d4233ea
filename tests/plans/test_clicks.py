"""Tests for click parsing and for the click streaming jobs across restarts and replays."""

import json
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lakeworks.plans.clicks import (
    compaction,
    landing,
    pages,
    streams,
    timely_abandonment,
)
from lakeworks.plans.clicks.abandonment import AbandonedVisits, start_abandoned_visits
from lakeworks.plans.clicks.messages import (
    BOOKING_FLOW,
    flatten,
    messages_to_actions,
    audit_payload_keys,
)
from lakeworks.session import setting
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import TRIGGER_ONCE
from tests.support.builders import Producer, assert_rows, parse_utc, make_messages_df

VISIT = {"page_id": BOOKING_FLOW.page_id, "is_page_view": "Yes"}
PRESS = {"button_id": BOOKING_FLOW.button_id, "is_button_click": "Yes"}


def click(time, action=None, customer=1):
    return {
        "customer_id": customer,
        "timestamp": f"2024-03-{time}:00",
        **(action or {}),
    }


def march(time):
    return parse_utc(f"2024-03-{time}")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that sends payloads and runs a job from its checkpoint to drain the topic."""
    producer = Producer(spark, tmp_path)

    def run(start_job, output_paths, *payloads, arrival="2024-04-01", **options):
        producer.send(*payloads, arrival=arrival)
        checkpoint = str(tmp_path / "checkpoint")
        start_job(
            producer.stream(), *output_paths, checkpoint, TRIGGER_ONCE, **options
        ).awaitTermination()

    return run


def test_flatten_parses_only_well_formed_json_objects(spark):
    # The malformed payloads are synthetic.
    malformed = [
        b'{"customer_id": 1',
        b'{"customer_id": 1, "a": yes}',
        b"{'customer_id': 1}",
    ]
    malformed += [
        b'{"customer_id": 1}}',
        b'{"customer_id": 1} {}',
        b'[{"customer_id": 1}]',
        b"",
        None,
    ]
    malformed += [b'{"customer_id":1},"x":2', b'{"customer_id":2},"_end":""} junk']
    malformed += [
        b'{"customer_id":4},"payload":{"customer_id":99}',
        b'{"customer_id":5},"":{}',
    ]
    malformed += [b'{"customer_id":6}}} junk', b'{"customer_id":7}},"x":{"y":{}']
    legacy_payload = {
        "customer_id": "7",
        "os_version": "iOS",
        "timestamp\n": "2024-03-04 00:25:46\n",
    }
    clicks_df = flatten(
        make_messages_df(spark, legacy_payload, *malformed),
        ["customer_id", "OS_version", "timestamp"],
    )
    assert_rows(
        clicks_df,
        [(7, None, "2024-03-04 00:25:46"), *[(None, None, None)] * len(malformed)],
    )


def test_key_audit_counts_duplicate_keys_once_and_ignores_nested_keys(spark):
    audit_df = audit_payload_keys(
        make_messages_df(spark, b'{"lat": null, "lat": 2, "x": {"lon": 1}}', b"{}")
    )
    expected = [("lat", 1, True), ("x", 1, False)]
    assert_rows(audit_df.select("field_name", "messages", "is_expected"), expected)


def test_engagement_computes_scrolls_and_dwell_time_without_a_join(spark):
    messages_df = make_messages_df(
        spark, click("04 10:00", VISIT | {"is_scroll_down": "Yes"})
    )
    with patch.object(pages, "materialize", wraps=pages.materialize) as materialize_spy:
        pages.engagement(messages_df)
    (views_df,) = materialize_spy.call_args.args
    plan = (
        views_df.select("is_scrolled", "dwell")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Up to four shuffles: one each to deduplicate views and scrolls, then two for the windows.
    assert "Join" not in plan and plan.count("Exchange") <= 4


def test_landing_writes_each_message_exactly_once_across_restart(
    spark, tmp_path, deliver
):
    landing_path = str(tmp_path / "landed")
    deliver(landing.start_landing, [landing_path], b" same\n", None, b"")
    deliver(landing.start_landing, [landing_path], b" same\n", b"not \xff text")
    expected = [(" same\n",), (" same\n",), (None,), ("",), ("not \ufffd text",)]
    assert_rows(landing.read_landed(spark, landing_path).select("value"), expected)


def test_deduplication_drops_duplicates_that_arrive_after_restart(
    spark, tmp_path, deliver
):
    output_paths = [str(tmp_path / "clicks"), str(tmp_path / "quarantine")]
    original = click("04 10:00")
    other = click("05 10:00", customer=2)
    reformatted = json.dumps(original, indent=1).encode()
    deliver(streams.start_deduplication, output_paths, original, original, b"{}")
    deliver(streams.start_deduplication, output_paths, original, reformatted, other)
    stored_df = streams.open_click_table(spark, output_paths[0]).read()
    assert_rows(stored_df.select("customer_id"), [(1,), (1,), (2,)])
    assert_rows(spark.read.parquet(output_paths[1]).select("msg_value"), [(b"{}",)])


def test_late_click_merges_two_sessions_and_replay_is_idempotent(
    spark, tmp_path, deliver
):
    path = str(tmp_path / "sessions")
    initial_clicks = [click("04 23:40"), click("05 00:40", PRESS), click("05 01:11")]
    deliver(
        streams.start_sessions, [path], *initial_clicks, click("04 23:50", customer=2)
    )
    assert streams.open_session_table(spark, path).read().count() == 4

    late_click = click("05 00:10")
    deliver(streams.start_sessions, [path], late_click)
    sessions = streams.open_session_table(spark, path)
    streams.merge_into_sessions(
        sessions, messages_to_actions(make_messages_df(spark, late_click)), batch_id=1
    )
    expected = [
        (1, march("04 23:40"), march("05 00:40"), 3, 1),
        (1, march("05 01:11"), march("05 01:11"), 1, 0),
        (2, march("04 23:50"), march("04 23:50"), 1, 0),
    ]
    assert_rows(sessions.read().drop("batch_id"), expected)


def test_outlier_timestamp_does_not_rewrite_unrelated_partitions(spark, tmp_path):
    def merge_batch(batch_id, *clicks):
        streams.merge_into_sessions(
            sessions, messages_to_actions(make_messages_df(spark, *clicks)), batch_id
        )

    sessions = streams.open_session_table(spark, str(tmp_path))
    overnight_clicks = [click("07 23:00"), click("07 23:30"), click("08 00:00")]
    merge_batch(
        0, click("04 10:00"), click("05 10:00"), click("06 10:00"), *overnight_clicks
    )
    unrelated_files = set(tmp_path.glob("period=2024-03-0[456]/*"))
    merge_batch(
        1, click("07 22:40"), click("07 22:40") | {"timestamp": "2001-01-01 00:00:00"}
    )
    assert set(tmp_path.glob("period=2024-03-0[456]/*")) == unrelated_files
    assert_rows(sessions.read().select("click_count"), [(1,), (1,), (1,), (1,), (4,)])


def test_compaction_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path, deliver
):
    landing_path = str(tmp_path / "landed")
    archive_path = tmp_path / "archive"
    deliver(
        landing.start_landing,
        [landing_path],
        click("04 10:00"),
        click("05 10:00"),
        None,
    )
    compaction.compact_landed(spark, landing_path, str(archive_path))
    unaffected_files = set(archive_path.glob("period=2024-03-05/*"))

    def publish_then_fail(table, partitions, publish=PartitionedTable.publish):
        publish(table, partitions)
        raise InterruptedError

    deliver(landing.start_landing, [landing_path], click("04 10:00"))
    with patch.object(PartitionedTable, "publish", publish_then_fail):
        with pytest.raises(StreamingQueryException):
            compaction.compact_landed(spark, landing_path, str(archive_path))
    for _ in range(2):
        compaction.compact_landed(spark, landing_path, str(archive_path))
    dates_df = (
        compaction.open_raw_archive(spark, str(archive_path))
        .read()
        .select("click_date")
    )
    assert_rows(
        dates_df,
        [(date(2024, 3, 4),), (date(2024, 3, 4),), (date(2024, 3, 5),), (None,)],
    )
    assert set(archive_path.glob("period=2024-03-05/*")) == unaffected_files
    assert len(list(archive_path.glob("period=2024-03-04/part-*"))) == 1


def test_compaction_counts_rows_without_rescanning_input(spark, tmp_path, deliver):
    landing_path = str(tmp_path / "landed")
    dataframe_cls = type(spark.range(0))
    plans = []

    def collect_spy(df, original_collect=dataframe_cls.collect):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    def count_spy(df):
        return collect_spy(df.groupBy().count())[0][0]

    deliver(landing.start_landing, [landing_path], click("04 10:00"), click("05 10:00"))
    with setting(spark, "spark.sql.maxMetadataStringLength", 1_000):
        with patch.multiple(dataframe_cls, collect=collect_spy, count=count_spy):
            compaction.compact_landed(spark, landing_path, str(tmp_path / "archive"))
    assert sum("Scan ExistingRDD" in plan for plan in plans) == 1
    (staged_scan_plan,) = [plan for plan in plans if "_staged" in plan]
    assert "PushedAggregation: [COUNT(*)]" in staged_scan_plan


def test_compaction_preserves_malformed_messages_and_handles_empty_files(
    spark, tmp_path
):
    landing_path = tmp_path / "landed"
    archive_path = str(tmp_path / "archive")
    landing_path.mkdir()
    # The malformed payloads are synthetic.
    valid_json = json.dumps(click("04 10:00"))
    bad_date_json = json.dumps(click("32 10:00"))
    rows = [
        (None, key, value)
        for key in (None, "")
        for value in (None, "", valid_json[:-1], bad_date_json)
    ]
    rows += [(date(2024, 3, 4), "1", valid_json)] * 2
    for file_index, batch in enumerate([[], rows, [], rows]):
        lines = [json.dumps({"key": key, "value": value}) for _, key, value in batch]
        (landing_path / f"{file_index}.json").write_text("\n".join(lines))
        compaction.compact_landed(spark, str(landing_path), archive_path)
    assert_rows(
        compaction.open_raw_archive(spark, archive_path).read().drop("batch_id"),
        rows * 2,
    )


@pytest.mark.parametrize("kept", [0, 2])
def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, tmp_path, deliver, kept
):
    landing_path = str(tmp_path / "landed")
    archive_path = str(tmp_path / "archive")
    deliver(landing.start_landing, [landing_path], click("04 10:00"))
    compaction.compact_landed(spark, landing_path, archive_path)

    def stage_with_row_loss(table, df, stage=PartitionedTable.stage):
        return stage(table, df.limit(kept))

    deliver(landing.start_landing, [landing_path], click("04 11:00"), click("05 10:00"))
    with patch.object(PartitionedTable, "stage", stage_with_row_loss):
        with pytest.raises(StreamingQueryException, match="The growth of the archive"):
            compaction.compact_landed(spark, landing_path, archive_path)
    dates_df = (
        compaction.open_raw_archive(spark, archive_path).read().select("click_date")
    )
    assert_rows(dates_df, [(date(2024, 3, 4),)])


def test_timely_abandonment_ignores_events_that_arrive_after_deadline(
    spark, tmp_path, deliver
):
    output_path = str(tmp_path / "visits")

    def deliver_at(time, *payloads):
        start_job = timely_abandonment.start_timely_abandonment
        deliver(start_job, [output_path], *payloads, arrival=f"2024-03-04 {time}")

    deliver_at(
        "11:00", *(click("04 10:55", VISIT, customer) for customer in (1, 2, 3, 3))
    )
    deliver_at("11:10", click("04 11:05", PRESS, 1), click("04 11:06", PRESS, 2))
    deliver_at("11:10:01", click("04 11:00", PRESS, 3), click("04 10:55", VISIT, 4))
    deliver_at("12:00", b"any message moves the clock")
    expected = [
        (customer, march("04 10:55"), march("04 11:10"), 3) for customer in (2, 3)
    ]
    assert_rows(
        timely_abandonment.read_timely_abandonment(spark, output_path), expected
    )
    assert spark.read.parquet(f"{tmp_path}/checkpoint/signals/1").isEmpty()


def test_late_press_updates_hourly_conversion(spark, tmp_path, deliver):
    path = str(tmp_path / "hours")
    deliver(
        streams.start_hourly_conversion,
        [path],
        click("04 10:05", VISIT),
        click("20 08:00"),
    )
    deliver(streams.start_hourly_conversion, [path], click("04 10:59", PRESS))
    expected = [
        (march("04 10:00"), None, 2, 1, 1, 1.0),
        (march("20 08:00"), None, 1, 0, 0, None),
    ]
    assert_rows(streams.open_hourly_conversion_table(spark, path).read(), expected)


def test_abandoned_visits_allow_for_late_presses_and_are_emitted_once(
    spark, tmp_path, deliver
):
    output_path = str(tmp_path / "visits")
    visits = AbandonedVisits(spark, output_path)

    def deliver_batch(*payloads):
        deliver(
            start_abandoned_visits,
            [output_path],
            *payloads,
            patience=timedelta(hours=1),
        )

    deliver_batch(
        click("04 23:55", VISIT),
        click("04 23:55", VISIT, 2),
        click("04 23:55", VISIT, 2),
    )
    assert_rows(visits.read(), [])
    deliver_batch(
        click("05 00:05", PRESS),
        click("05 00:06", PRESS, 2),
        click("05 09:00", VISIT, 3),
    )
    assert_rows(visits.read(), [(2, march("04 23:55"))])
    deliver_batch(click("04 23:55", VISIT, 2), click("04 08:00", VISIT, 4))
    assert_rows(visits.read(), [(2, march("04 23:55")), (4, march("04 08:00"))])
    visits.finish()
    assert_rows(visits.read().select("customer_id"), [(2,), (3,), (4,)])
