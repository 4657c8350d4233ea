"""Tests for invoice metrics and for the retail streaming jobs across restarts and replays."""

import json
from decimal import Decimal
from unittest.mock import patch

import pytest
from lakeworks.plans.retail import streams
from lakeworks.plans.retail.alerts import SalesAlerts
from lakeworks.plans.retail.archive import InvoiceArchive
from lakeworks.plans.retail.invoices import (
    INVOICE_SCHEMA,
    parse_invoices,
    summarize_messages,
)
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import TRIGGER_ONCE, CheckpointMismatchError
from tests.support.builders import (
    Producer,
    assert_rows,
    parse_utc,
    make_messages_df,
    table,
)


def invoice(time="00:00", kind="ORDER", items=((1, 10),), number=1):
    line_items = items and [
        {"quantity": quantity, "unit_price": price} for quantity, price in items
    ]
    return dict(
        invoice_no=number,
        timestamp=f"2024-04-01 10:{time}",
        type=kind,
        items=line_items,
    )


def test_computes_invoice_metrics_and_kpis(spark):
    cases = [
        (invoice(items=[(2, 600), (3, 15)]), (Decimal("1245"), 5, 1, 0)),
        (invoice(kind="RETURN", items=[(1, 10.5)]), (Decimal("-10.5"), 1, 0, 1)),
        (invoice(kind="order", items=[(2, 0.25)]), (Decimal("-0.5"), 2, 0, 0)),
        (invoice(items=[]), (0, 0, 1, 0)),
        (invoice(items=None), (None, None, 1, 0)),
    ]
    summaries_df = summarize_messages(
        make_messages_df(spark, *(payload for payload, _ in cases))
    )
    metrics_df = summaries_df.select(
        "total_cost", "total_items", "is_order", "is_return"
    )
    assert_rows(metrics_df, [expected for _, expected in cases])
    kpis_df = streams.MINUTE_KPIS.compute(summaries_df).drop(
        "window_start", "window_end"
    )
    assert_rows(kpis_df, [(5, "1,234.00", "308.50", "0.20")])


def test_unparseable_field_does_not_affect_other_fields(spark):
    # The malformed payloads are synthetic.
    payloads = [
        invoice(items=[(2, "12,50")]),
        {"items": "none", "invoice_no": "A", "timestamp": "soon"},
        b'{"invoice_no": 1, "items": [{"quantity": 1}, {"quantity": yes}]}',
        b'{"items": [{"quantity": 3, "unit_price": 12345678901234.5678}]}',
    ]
    summaries_df = summarize_messages(make_messages_df(spark, *payloads))
    expected = [("1", None, 2), ("A", None, None), (None, None, None)]
    expected.append((None, Decimal("-37037036703703.7034"), 3))
    assert_rows(
        summaries_df.select("invoice_no", "total_cost", "total_items"), expected
    )


def test_duplicate_keys_non_ascii_numbers_and_malformed_items_do_not_affect_other_fields(
    spark,
):
    # The malformed payloads are synthetic.
    cases = [
        (
            b'{"invoice_no": 1, "x": 1, "x": 2, "items": [{"quantity": "n/a"}]}',
            ("1", None, None),
        ),
        (
            b'{"invoice_no": 2, "x": 1, "x": 2, "items": {"quantity": 1}}',
            ("2", None, None),
        ),
        (invoice(items=[("3", "1’2")], number=3), ("3", None, 3)),
        (invoice(items=[(2, "1.5"), (1, 2e2)], number=4), ("4", 203, 3)),
        (
            {"invoice_no": 5, "items": [{"quantity": 1, "unit_price": 1}, 7]},
            ("5", None, None),
        ),
        (
            {"invoice_no": '"unit_price": 6', "items": "[]"},
            ('"unit_price": 6', None, None),
        ),
        (b'{"invoice_no": 7, "items": [{"unit_price": 07}]}', (None, None, None)),
        (b'{"invoice_no": 8, "items": 0},"x":{}', (None, None, None)),
    ]
    summaries_df = summarize_messages(
        make_messages_df(spark, *(payload for payload, _ in cases))
    )
    assert_rows(
        summaries_df.select("invoice_no", "total_cost", "total_items"),
        [row for _, row in cases],
    )


def test_numbers_parse_identically_when_unquoted_quoted_or_under_escaped_key(spark):
    # Map each synthetic JSON literal to its expected value as a price and as a quantity.
    cases = {
        "3": (3, 3),
        "-0": (0, 0),
        "2.0": (2, None),
        "0.00005": (Decimal("0.0001"), None),
        "-1.23455": (Decimal("-1.2346"), None),
        "25E-1": (Decimal("2.5"), None),
        "2147483648": (2_147_483_648, None),
        "99999999999999.99995": (None, None),
        "1e99999999": (None, None),
        "true": (None, None),
    }
    cases |= {f'"{literal}"': parsed for literal, parsed in cases.items()}
    cases |= {'"1,250"': (None, None), '""': (None, None), "[1]": (None, None)}
    expected_by_field = {}
    for literal, (price, quantity) in cases.items():
        expected_by_field[f'"unit_price" :\n{literal}'] = (price, None)
        expected_by_field[f'"unit\\u005fprice": {literal}'] = (price, None)
        expected_by_field[f'"quantity": {literal}'] = (None, quantity)
    payloads = [
        f'{{"invoice_no": {number}, "items": [{{{field}}}]}}'.encode()
        for number, field in enumerate(expected_by_field)
    ]
    items_df = parse_invoices(make_messages_df(spark, *payloads)).selectExpr(
        "invoice_no", "inline(items)"
    )
    expected = [
        (str(number), *parsed)
        for number, parsed in enumerate(expected_by_field.values())
    ]
    assert_rows(items_df.select("invoice_no", "unit_price", "quantity"), expected)


@pytest.mark.parametrize(("printed_rows", "expected"), [(None, 25), (3, 3)])
def test_summary_prints_full_batch_unless_row_limit_is_set(
    spark, tmp_path, capsys, printed_rows, expected
):
    producer = Producer(spark, tmp_path)
    country = "Far " * 30
    producer.send(*[{"country": country}] * 25)
    paths = (str(tmp_path / name) for name in ("summary", "checkpoint"))
    streams.start_summary(
        producer.stream(), *paths, TRIGGER_ONCE, printed_rows
    ).awaitTermination()
    assert capsys.readouterr().out.count(country) == expected


@pytest.mark.parametrize(
    ("length", "start"), [("1 minute", "23:59"), ("7 minutes", "23:53")]
)
def test_pre_epoch_invoice_is_assigned_to_correct_window(
    spark, tmp_path, length, start
):
    producer = Producer(spark, tmp_path)
    feed = streams.KpiFeed(length=length, nested=True)
    producer.send(invoice() | {"timestamp": "1969-12-31 23:59:30"}, invoice())
    feed.start(
        producer.stream(), f"{tmp_path}/kpis", f"{tmp_path}/state", TRIGGER_ONCE
    ).awaitTermination()
    [line] = "".join(
        file.read_text() for file in tmp_path.glob("kpis/part-*")
    ).splitlines()
    expected_window = {
        "start": f"1969-12-31T{start}:00.000Z",
        "end": "1970-01-01T00:00:00.000Z",
    }
    assert json.loads(line)["window"] == expected_window


@pytest.mark.parametrize(
    "start",
    [streams.start_country_totals, streams.start_summary, streams.MINUTE_KPIS.start],
)
def test_sink_rejects_mismatched_checkpoint(spark, tmp_path, start):
    stream_df = Producer(spark, tmp_path).stream()
    output_path = str(tmp_path / "output")
    start(stream_df, output_path, f"{tmp_path}/first", TRIGGER_ONCE).awaitTermination()
    with pytest.raises(CheckpointMismatchError):
        start(stream_df, output_path, f"{tmp_path}/second", TRIGGER_ONCE)


def test_alerts_evaluate_empty_windows_and_ignore_dropped_late_invoices(
    spark, tmp_path
):
    producer = Producer(spark, tmp_path)
    output_path = str(tmp_path / "alerts")
    alerts = SalesAlerts(baseline_minutes=2)
    for event_times in (
        ["00:00", "01:00", *["02:00"] * 2, *["03:30"] * 3],
        ["01:30", "03:00", "20:00"],
    ):
        producer.send(*map(invoice, event_times))
        alerts.start(
            producer.stream(), output_path, f"{tmp_path}/checkpoint", TRIGGER_ONCE
        ).awaitTermination()
    expected = [(3, "surge", 4, 1.5), (4, "drop", 0, 3), (5, "drop", 0, 2)]
    expected = [
        (parse_utc(f"2024-04-01 10:0{minute}"), *rest) for minute, *rest in expected
    ]
    assert_rows(alerts.read(spark, output_path), expected)


def test_windows_are_emitted_once_and_drop_late_data_only_after_closing(
    spark, tmp_path
):
    producer = Producer(spark, tmp_path)
    output_path = str(tmp_path / "kpis")
    batches = [
        (["00:10", "00:50", "01:10"], {}),
        (["00:55", "02:00"], {0: 3}),
        (["00:20", "01:30"], {0: 3}),
        (["05:00"], {0: 3, 1: 2, 2: 1}),
    ]
    for event_times, closed_windows in batches:
        producer.send(*map(invoice, event_times))
        query = streams.MINUTE_KPIS.start(
            producer.stream(), output_path, f"{tmp_path}/checkpoint", TRIGGER_ONCE
        )
        query.awaitTermination()
        expected = [
            (parse_utc(f"2024-04-01 10:0{minute}"), count)
            for minute, count in closed_windows.items()
        ]
        assert_rows(
            streams.MINUTE_KPIS.read(spark, output_path).select("window_start", "OPM"),
            expected,
        )


def test_country_totals_recover_from_crash_between_table_writes(spark, tmp_path):
    totals = streams.CountryTotals(spark, str(tmp_path))
    batch_df = make_messages_df(spark, invoice(), invoice(), invoice(number=None))
    with patch.object(PartitionedTable, "append", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            totals.add(batch_df, 0)
    totals.add(batch_df, 0)
    totals.add(
        make_messages_df(spark, invoice(), invoice("never", "RETURN", [(1, 4)])), 1
    )
    assert_rows(totals.read(), [(None, 2, 1, 1, 6)])


def test_archive_merge_is_idempotent(spark, tmp_path):
    archive = InvoiceArchive(spark, str(tmp_path))
    archive.load(
        table(spark, INVOICE_SCHEMA, [{"invoice_no": "1"}, {"invoice_no": "1"}, {}])
    )
    messages_df = make_messages_df(
        spark, invoice(), invoice(number=2), invoice(kind="RETURN", number="2"), b"{}"
    )
    for _ in range(2):
        archive.merge(messages_df)
    expected = [
        ("1", None, False),
        ("1", None, False),
        (None, None, False),
        ("2", 10, True),
    ]
    assert_rows(
        archive.overview().select("invoice_no", "total_cost", "is_new"), expected
    )
    assert_rows(
        archive.quarantine.read().select("msg_offset", "msg_value"), [(3, b"{}")]
    )
