"""Tests for sinks, topics and the shared checkpoint directory."""

import json
import shutil
from unittest import mock

import pytest
from pyspark.sql import functions as F

from pulseward.operators.alerts import (
    alert_messages,
    build_alerts,
    build_archive_records,
)
from pulseward.schemas import MESSAGE, RESULT
from pulseward.sources import sinks, topics, workspace
from pulseward.sources.tables import create_local_dataframe
from pulseward.streaming.analyzer import run_message_analyzer
from tests.support import (
    timestamp_at,
    frame,
    write_input_file,
    make_message,
    build_paths,
    result,
    rows,
    stops_at,
    read_table_rows,
    make_prediction,
)


def test_upsert_recovers_partition_lost_in_interrupted_overwrite(spark, tmp_path):
    def upsert(*changes):
        sinks.upsert(
            create_local_dataframe(spark, changes, "key string, x int, part int"),
            str(tmp_path),
            ["key"],
            "part",
        )

    upsert(("a", 1, 0), ("b", 1, 0), ("c", 1, 1))
    with stops_at("pulseward.sources.sinks.replace_partitions"):
        upsert(("a", 2, 0))
    for path in (tmp_path / "part=0").glob("part-*"):
        path.unlink()
    upsert(("a", 3, 0))
    upsert(("c", 4, 1))
    assert read_table_rows(tmp_path, "key", "x") == [("a", 3), ("b", 1), ("c", 4)]


def test_publish_commits_micro_batch_atomically(spark, tmp_path):
    messages_df = frame(spark, [make_message(n, "{}") for n in range(40)], MESSAGE)
    with stops_at("pulseward.sources.files.Location.move_to"):
        topics.publish(messages_df, str(tmp_path), 0)
    assert (
        spark.read.schema(MESSAGE)
        .parquet(str(tmp_path), recursiveFileLookup=True)
        .isEmpty()
    )
    topics.publish(messages_df, str(tmp_path), 0)
    assert read_table_rows(tmp_path, "record_id") == [(n,) for n in range(40)]


def test_publish_recovers_from_partial_rename(spark, tmp_path):
    messages_df = frame(
        spark, [make_message(n, "{}") for n in range(40)], MESSAGE
    ).repartition(3)
    with stops_at("pulseward.sources.files.Location.move_to"):
        topics.publish(messages_df, str(tmp_path), 0)
    (tmp_path / "micro_batch=0").mkdir()
    shutil.copy(next(tmp_path.glob("_*/part-*")), tmp_path / "micro_batch=0")
    topics.publish(messages_df, str(tmp_path), 0)
    assert read_table_rows(tmp_path, "record_id") == [(n,) for n in range(40)]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        sinks.overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_run_dir_is_under_configured_checkpoint_dir(spark):
    assert workspace.new_run_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_kafka_address_parsing():
    assert topics.kafka_address("kafka://one:9092,two:9092/raw") == (
        "one:9092,two:9092",
        "raw",
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        topics.kafka_address("kafka://one:9092")


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = create_local_dataframe(
        spark,
        [
            (None, b"{}", 0, 5, timestamp_at(0)),
            ("é".encode(), b"\xff", 1, 5, timestamp_at(1)),
        ],
        schema,
    )
    kafka_df = kafka_df.withColumn(
        "headers", F.lit(None).cast("array<struct<key: string, value: binary>>")
    )
    assert rows(topics.from_kafka_records(kafka_df)) == [
        make_message(5, "{}", 0, None),
        make_message(2**48 + 5, "�", 1, "é"),
    ]


def test_converts_messages_to_kafka_records_in_arrival_order(spark):
    messages_df = frame(
        spark, [make_message(1, "later", 1), make_message(2, "sooner", 0)], MESSAGE
    )
    records = rows(topics.to_kafka_records(messages_df))
    assert [
        (row["key"], row["value"], row["headers"][0]["value"]) for row in records
    ] == [
        ("K", "sooner", b"2"),
        ("K", "later", b"1"),
    ]


def test_duplicate_kafka_result_is_archived_and_alerted_once(spark, tmp_path):
    payload = json.dumps(
        {"patient_id": "A", "events": [{}], "predictions": [make_prediction(0.9)]}
    )
    produced_df = topics.to_kafka_records(
        frame(spark, [make_message(7, payload)], MESSAGE)
    )
    for offset in (1, 100_000):
        consumed_df = produced_df.withColumns(
            {
                "partition": F.lit(0),
                "offset": F.lit(offset),
                "timestamp": F.lit(timestamp_at(offset)),
            }
        )
        write_input_file(
            tmp_path / "in", rows(topics.from_kafka_records(consumed_df)), MESSAGE
        )
        run_message_analyzer(
            spark,
            *build_paths(
                tmp_path, "in", "archive", "alerts", "quarantine", "checkpoint"
            ),
        )
    for table_name in ("archive", "alerts"):
        assert read_table_rows(tmp_path / table_name, "record_id", "arrived_at") == [
            (7, timestamp_at(0))
        ]


def test_messages_are_partitioned_by_key_only_when_ordering_is_required(spark):
    messages_df = frame(
        spark,
        [make_message(n, "{}", key="K" if n % 2 else None) for n in range(80)],
        MESSAGE,
    ).repartition(4)

    def count_partitions_by_key(**options) -> dict:
        key_partitions_df = (
            topics.to_kafka_records(messages_df, **options)
            .select("key", F.spark_partition_id())
            .distinct()
        )
        return dict(key_partitions_df.groupBy("key").count().collect())

    assert (
        count_partitions_by_key() == {"K": 1, None: 4}
        and count_partitions_by_key(in_order=False)["K"] > 1
    )


def test_converts_alerts_to_keyed_messages(spark):
    archive_df = build_archive_records(
        frame(
            spark,
            [
                result(1, 0, [make_prediction(0.6), make_prediction(0.9)]),
                result(2, 0, []),
            ],
            RESULT,
        )
    )
    [alert] = rows(alert_messages(build_alerts(archive_df)))
    payload = json.loads(alert["payload"])
    assert (alert["msg_key"], payload["anomaly_count"], payload["anomalies"]) == (
        "A",
        1,
        [make_prediction(0.9) | {"event_index": 1}],
    )
    assert (
        " ".join(payload)
        == "patient_id timestamp batch_size anomaly_count anomalies events predictions"
    )
