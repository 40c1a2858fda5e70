"""Tests for general-purpose operators on skewed data, ties and degenerate input."""

import bisect
import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseward.operators import charts, ordering, profiling
from pulseward.operators.dedup import drop_recent_duplicates
from pulseward.operators.enrichment import enrich
from pulseward.operators.features import one_hot
from pulseward.operators.quantiles import quartiles, ranked_values
from pulseward.operators.validation import (
    ValidationRule,
    is_valid_reading,
    reading_rules,
    validate_readings,
)
from pulseward.plans import dataset, readings
from pulseward.schemas import READING
from pulseward.sources.tables import read_table, create_local_dataframe
from tests import brute_force as brute
from tests.support import assert_rows_equal, frame, make_reading, rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows that include a hot key and a null key."""
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]), n, rng.randrange(500))
        for n in range(2000)
    ]


def test_running_aggregates_match_per_group_window(spark, skewed):
    df = create_local_dataframe(spark, skewed, "key string, n long, x long")
    for running_agg, reference_agg in (
        (ordering.running_sum, sum),
        (ordering.running_max, lambda xs: max(xs, default=None)),
    ):
        actual = rows(
            running_agg(df, ["key"], ["n"], F.col("x")).withColumn(
                "task", F.spark_partition_id()
            )
        )
        assert max(
            map(len, brute.group_by(actual, lambda row: row.pop("task")).values())
        ) < 0.35 * len(skewed)
        expected = []
        for group in brute.group_by(skewed, lambda row: row[0]).values():
            values = [x for *_, x in group]
            expected += [
                {
                    "key": key,
                    "n": n,
                    "x": x,
                    "preceding": reference_agg(values[:index]),
                    "overall": reference_agg(values),
                }
                for index, (key, n, x) in enumerate(group)
            ]
        assert_rows_equal(actual, expected)


@pytest.mark.usefixtures("either_layout")
def test_quartiles_are_exact_across_partitions(spark, skewed):
    df = create_local_dataframe(
        spark, [*skewed, ("one", 0, 7)], "key string, n long, x long"
    )
    ranked_df = ranked_values(df, ["key"], F.col("x"))
    expected = [
        {"key": key}
        | dict(
            zip(
                ("q1", "median", "q3"),
                np.quantile([x for *_, x in group], [0.25, 0.5, 0.75]),
            )
        )
        for key, group in brute.group_by(
            [*skewed, ("one", 0, 7)], lambda row: row[0]
        ).items()
    ]
    assert_rows_equal(ranked_df.groupBy("key").agg(*quartiles()), expected)


@pytest.mark.usefixtures("either_layout")
def test_drops_recent_duplicates_with_skewed_message_ids(spark):
    rng = random.Random(2)
    arrivals = list(accumulate(rng.choice([0, 1, 600, 601]) for _ in range(1500)))
    message_ids = ["x"] * 6 + ["y", "", None]
    records = [
        make_reading(n, time, message_id=rng.choice(message_ids))
        for n, time in enumerate(arrivals)
    ]
    last_seen, expected = {}, []
    for record, time in zip(records, arrivals):
        if (
            not record["message_id"]
            or time - last_seen.get(record["message_id"], -math.inf) > 600
        ):
            expected.append({"record_id": record["record_id"]})
        last_seen[record["message_id"]] = time
    assert_rows_equal(
        drop_recent_duplicates(frame(spark, records, READING), 600 * 10**6).select(
            "record_id"
        ),
        expected,
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir, tables):
    records_by_day = brute.group_by(
        tables["sensor_readings"], lambda row: row["arrived_at"].date()
    )
    groups = {
        (day, vital): values
        for day, records in records_by_day.items()
        for vital in brute.VITAL_RANGES
        if (
            values := sorted(
                row[vital] for row in records if brute.is_finite(row[vital])
            )
        )
    }
    actual = rows(readings.vital_quartiles_approx(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["arrival_date"], row["vital"]]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = range(
                bisect.bisect_left(values, row[name]) + 1,
                bisect.bisect_right(values, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1
                for rank in ranks
            )


def test_scan_filter_matches_validation_rules(spark, data_dir):
    validated_df = validate_readings(read_table(spark, data_dir, "sensor_readings"))
    assert validated_df.filter(
        ~is_valid_reading().eqNullSafe(F.col("is_valid"))
    ).isEmpty()


def test_custom_rule_errors_follow_standard_rule_errors(spark):
    rules = [*reading_rules(), ValidationRule("too_young", F.col("age") < 18)]
    validated_df = validate_readings(
        frame(
            spark, [make_reading(1, age=9, temperature=34.25), make_reading(2)], READING
        ),
        rules,
    )
    assert [row["errors"] for row in rows(validated_df)] == [
        ["Temperature out of range: 34.3", "too_young"],
        [],
    ]


def test_enrichment_preserves_columns_and_is_idempotent(spark):
    enriched_df = enrich(
        frame(spark, [make_reading(1, weight_kg=91.5, height_m=1.68)], READING)
    )
    assert enriched_df.columns == [*READING.names, "processed_at"]
    assert tuple(enriched_df.select("hrv", "bmi", "activity_level").first()) == (
        80.0,
        32.42,
        "unknown",
    )
    assert rows(enrich(enriched_df).drop("processed_at")) == rows(
        enriched_df.drop("processed_at")
    )


def test_one_hot_drops_first_category_and_rejects_high_cardinality(spark):
    encoded_df = one_hot(
        create_local_dataframe(spark, [("c",), ("a",), (None,), ("b",)], "ward string"),
        "ward",
    )
    assert [tuple(row.items()) for row in rows(encoded_df)] == [
        (("ward_b", b), ("ward_c", c)) for b, c in [(0, 1), (0, 0), (0, 0), (1, 0)]
    ]
    with pytest.raises(ValueError, match="different values"):
        one_hot(spark.range(2000).select(F.col("id").cast("string")), "id")


def test_constant_column_has_null_correlation(spark):
    records = [(0.1, 1.0, None), (0.1, 2.0, math.inf), (0.1, 4.0, 5.0)]
    df = create_local_dataframe(spark, records, "a double, b double, c double")
    actual = {
        (a, b): (count, value)
        for a, b, count, value in profiling.correlations(df, ["a", "b", "c"]).collect()
    }
    assert len(actual) == 9
    assert [actual["a", "b"], actual["b", "b"], actual["c", "b"]] == [
        (3, None),
        (3, 1.0),
        (1, None),
    ]


def test_constant_column_widens_histogram_range_and_has_empty_density(spark):
    df = create_local_dataframe(spark, [(2.0,)] * 3, "x double")
    bins = rows(charts.histogram(df, F.col("x")))
    assert (bins[0]["bin_low"], bins[-1]["bin_high"], bins[15]["row_count"]) == (
        1.5,
        2.5,
        3,
    )
    assert charts.kernel_density(df, F.col("x")).isEmpty()


def test_kernel_density_is_accurate_with_extreme_outliers(spark):
    values = np.append(np.random.default_rng(0).normal(size=20_000), [-3000.0, 5000.0])
    curve = rows(
        charts.kernel_density(
            create_local_dataframe(spark, values[:, None].tolist(), "x double"),
            F.col("x"),
        )
    )
    _, expected = brute.estimate_kernel_density(values)
    np.testing.assert_allclose(
        [row["density"] for row in curve], expected, rtol=0, atol=2e-4 * expected.max()
    )


def test_scatter_sample_is_uniform(spark, data_dir, tables):
    columns = ["row_no", *dataset.KEY_FEATURES, "respiratory_rate"]
    points = [
        {name: row[name] for name in columns}
        for row in brute.deduplicate_export_rows(tables["vitals_dataset"])
    ]
    eligible = {
        row["row_no"]: row for row in points if all(map(brute.is_finite, row.values()))
    }
    sample = {
        row["row_no"]: row for row in rows(dataset.scatter_sample(spark, data_dir))
    }
    assert len(sample) == 1000 and all(
        eligible[row_no] == row for row_no, row in sample.items()
    )
    assert 420 <= sum(np.array(list(sample)) <= np.median(list(eligible))) <= 580
    population_rates, sample_rates = (
        [row["respiratory_rate"] for row in group.values()]
        for group in (eligible, sample)
    )
    assert abs(np.mean(sample_rates) - np.mean(population_rates)) <= 0.16 * np.std(
        population_rates
    )


def test_uniform_sample_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        charts.uniform_sample(
            spark.range(0, 100, 1, num_partitions), "id", 10, 42
        ).collect()
        for num_partitions in (1, 3)
    )
    assert single_partition_sample == multi_partition_sample
