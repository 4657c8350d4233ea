"""Tests for topic subscriptions and streaming query supervision."""

import time

import pytest

from lakeworks.streaming.sinks import TRIGGER_ONCE, start_foreach_batch
from lakeworks.streaming.supervision import StreamFailedError, run_streaming_queries
from lakeworks.streaming.topics import FolderTopic, KafkaTopic, open_topic, subscribe
from tests.support.builders import (
    Producer,
    assert_rows,
    parse_utc,
    make_messages_df,
    table,
)


def test_kafka_url_is_parsed_into_source_options():
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/sales", {"minPartitions": "64"}
    )
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "sales",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert open_topic("/lake/sales") == FolderTopic("/lake/sales")
    with pytest.raises(ValueError):
        open_topic("kafka://a.example:9092")


def test_queries_sharing_checkpoint_use_same_kafka_starting_timestamp(spark, tmp_path):
    topic = open_topic("kafka://a.example:9092/sales")
    initial_options = topic.latest_options(spark, str(tmp_path))
    assert int(initial_options["startingTimestamp"]) == pytest.approx(
        time.time() * 1000, abs=60_000
    )
    time.sleep(0.01)
    assert topic.latest_options(spark, str(tmp_path)) == initial_options


@pytest.mark.parametrize(("options", "tasks"), [({}, 1), ({"minPartitions": "3"}, 3)])
def test_folder_topic_repartitions_only_when_min_partitions_is_set(
    spark, tmp_path, options, tasks
):
    producer = Producer(spark, tmp_path)
    producer.send(b"one", b"two")
    assert (
        FolderTopic(str(producer.folder), options).read(spark).rdd.getNumPartitions()
        == tasks
    )


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp"""
    kafka_df = table(
        spark, schema, [(b"k", b"v", "sales", 3, 42, parse_utc("2024-04-01"))]
    )
    assert KafkaTopic.as_messages(kafka_df).dtypes == make_messages_df(spark).dtypes
    assert_rows(
        KafkaTopic.as_messages(kafka_df), [(42, 3, parse_utc("2024-04-01"), b"k", b"v")]
    )


@pytest.mark.parametrize("backlog", [[b"old", b"older"], []], ids=["backlog", "empty"])
def test_latest_skips_backlog_but_reads_messages_sent_while_stopped(
    spark, tmp_path, backlog
):
    (tmp_path / "with space").mkdir()
    producer = Producer(spark, tmp_path / "with space")
    checkpoint = str(tmp_path / "checkpoint")
    received = []

    def collect_batch(batch_df, _):
        received.extend(batch_df.collect())

    def start_query(trigger):
        stream_df = subscribe(spark, str(producer.folder), "latest", checkpoint)
        plan = stream_df._jdf.queryExecution().analyzed().toString()
        assert not any(file.name in plan for file in producer.folder.iterdir())
        return start_foreach_batch(stream_df, collect_batch, checkpoint, trigger)

    for payload in backlog:
        producer.send(payload)
    query = start_query("0 seconds")
    producer.send(b"while running")
    query.processAllAvailable()
    query.stop()
    producer.send(b"while stopped")
    start_query(TRIGGER_ONCE).awaitTermination()
    assert [message.msg_value for message in received] == [
        b"while running",
        b"while stopped",
    ]


def test_query_failure_stops_other_queries(spark, tmp_path):
    producer = Producer(spark, tmp_path)
    producer.send(b"anything")

    def make_starter(name, batch_fn):
        return lambda: start_foreach_batch(
            producer.stream(), batch_fn, str(tmp_path / name), "1 second"
        )

    def fail(*_):
        raise OSError("disk full")

    with pytest.raises(StreamFailedError, match="'broken'"):
        run_streaming_queries(
            {
                "sound": make_starter("a", lambda *_: None),
                "broken": make_starter("b", fail),
            }
        )
    assert spark.streams.active == []
