"""Tests for printing full tables with little data sent to the driver. Invoices are synthetic."""

import pickle

import pytest
from pyspark.sql.functions import desc

from lakeworks.plans.retail import streams
from lakeworks.session import setting
from lakeworks.sources.console import print_rows
from lakeworks.streaming.sinks import TRIGGER_ONCE
from tests.support.builders import Producer, table

INVOICES = [
    dict(
        invoice_no=n * 7919,
        country="Veldmark",
        timestamp=f"2024-04-01 10:00:{n % 60:02}",
    )
    for n in range(2_000)
]


@pytest.fixture
def fetched_sizes(spark, monkeypatch):
    """Record the pickled size in bytes of each row fetched to the driver by `toLocalIterator`."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def to_local_iterator_spy(df):
        for row in original_to_local_iterator(df):
            sizes.append(len(pickle.dumps(tuple(row))))
            yield row

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", to_local_iterator_spy)
    return sizes


def test_kpi_app_fetches_far_fewer_bytes_than_it_prints(
    spark, tmp_path, capsys, fetched_sizes
):
    producer = Producer(spark, tmp_path)
    producer.send(*INVOICES)
    streams.run_kpi_app(
        producer.stream(), f"{tmp_path}/output", f"{tmp_path}/state", TRIGGER_ONCE
    )
    stdout = capsys.readouterr().out
    assert stdout.count("Veldmark") == len(INVOICES)
    assert 0 < sum(fetched_sizes) < len(stdout) / 4


def test_summary_fetches_far_fewer_bytes_than_it_prints(
    spark, tmp_path, capsys, fetched_sizes
):
    producer = Producer(spark, tmp_path)
    producer.send(*INVOICES)
    paths = (str(tmp_path / name) for name in ("summary", "checkpoint"))
    streams.start_summary(producer.stream(), *paths, TRIGGER_ONCE).awaitTermination()
    stdout = capsys.readouterr().out
    assert stdout.count("Veldmark") == len(INVOICES)
    assert 0 < sum(fetched_sizes) < len(stdout) / 4


@pytest.mark.parametrize("limit", [None, 0, 30])
def test_print_rows_preserves_order_across_batches_and_partitions(
    spark, capsys, many_tasks, limit
):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        print_rows(spark.range(100).orderBy(desc("id")), limit)
    assert capsys.readouterr().out.splitlines() == [
        "id",
        *map(str, range(99, -1, -1)[:limit]),
    ]


def test_print_rows_prints_edge_case_strings_on_one_line_each(spark, capsys):
    # The invalid UTF-8 is synthetic.
    values = [b"", None, b"two\nlines", "São 😀".encode(), b"a\xffb"]
    df = table(spark, "raw binary", [(value,) for value in values])
    print_rows(df.selectExpr("string(raw) AS text"))
    expected = "text\n\nNULL\ntwo\\nlines\nSão 😀\na\N{REPLACEMENT CHARACTER}b\n"
    assert capsys.readouterr().out == expected
