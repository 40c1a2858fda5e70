"""Tests for Spark physical plans: shuffle counts, decode passes, predicate pushdown and column pruning."""

import re

import pytest
from pyspark.sql import functions as F

from pulseward.operators.chunks import CHUNK_COLUMN, Chunks
from pulseward.plans import alerts, batches, dataset, messages, readings, scoring

EXPECTED_SHUFFLE_COUNTS = {
    readings.reading_validation: 0,
    readings.reading_enrichment: 0,
    readings.reading_derived_measures: 0,
    scoring.reading_scores: 0,
    dataset.dataset_preview: 0,
    dataset.dataset_to_sensor_events: 0,
    readings.reading_dedup: 1,
    batches.tumbling_window_batches: 1,
    batches.anchored_batches_event_close: 1,
    batches.anchored_batches_timer_close: 1,
    alerts.anomaly_alerts: 1,
    dataset.dataset_dedup: 1,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(report) -> str:
        report(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("report", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count(plan_of, report):
    assert count_nodes(plan_of(report), "Exchange") == EXPECTED_SHUFFLE_COUNTS[report]


@pytest.mark.parametrize(
    "report",
    [messages.message_timestamp_normalize, messages.inference_request_quarantine],
)
def test_filter_on_decoded_columns_evaluates_udf_once(plan_of, report):
    assert count_nodes(plan_of(report), "ArrowEvalPython") == 1


def test_validation_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", plan_of(batches.tumbling_window_batches)
    )
    assert (
        "GreaterThanOrEqual(heart_rate,30.0)" in pushed_filters
        and "LessThanOrEqual(temperature,42.0)" in pushed_filters
    )


def test_alerts_scan_prunes_events_to_message_id(plan_of):
    assert "events:array<struct<message_id:string>>" in plan_of(alerts.anomaly_alerts)


def test_large_roster_is_not_broadcast(spark, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "Broadcast" not in plan_of(readings.reading_derived_measures)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("count", [1, 2, 7, 8, 1000])
def test_rows_are_assigned_to_chunks_by_range_boundaries(spark, count):
    chunks = Chunks(
        ["key"], ["id"], count + 1, cuts=[("k", 3 * n) for n in range(1, count + 1)]
    )
    labelled_df = chunks.label(spark.range(3 * count + 9).withColumn("key", F.lit("k")))
    assert all(
        row[CHUNK_COLUMN] == min(row.id // 3, count) for row in labelled_df.collect()
    )


def test_groups_are_split_only_when_keys_are_skewed(spark):
    df = spark.range(30_000).withColumns(
        {"even": F.col("id") % 1000, "skewed": F.greatest("id", F.lit(10_000))}
    )
    assert not Chunks.of(df, ["even"], ["id"]).cuts
    partition_counts_df = (
        Chunks.of(df, ["skewed"], ["id"])
        .deal(df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 0.3 * 30_000
