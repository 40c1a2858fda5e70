"""Tests that Spark task retries do not change results."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.operators.anchored import collect_batches
from pulseward.operators.closing import ClosingRule
from pulseward.operators.enrichment import STANDARD_ENRICHERS
from pulseward.operators.ordering import with_row_number
from pulseward.schemas import MESSAGE, READING
from pulseward.streaming.validation import run_validation
from tests.support import (
    assert_rows_equal,
    frame,
    write_input_file,
    make_message,
    build_paths,
    make_payload,
    make_reading,
    rows,
    read_table_rows,
)


def losing_first_attempts(table: DataFrame) -> DataFrame:
    """Return the same rows, forcing each task to fail on its first attempt."""

    @F.arrow_udf("long")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return ids

    return table.withColumn("record_id", fail_first_attempt("record_id"))


def test_batching_and_row_numbering_are_deterministic_across_retries(spark):
    readings_df = frame(spark, [make_reading(n, 0.7 * n) for n in range(1000)], READING)

    def build_batches(table):
        return collect_batches(table, "arrived_at", ClosingRule.ticking())

    def add_row_numbers(table):
        return with_row_number(
            table, ["patient_id"], ["arrived_at", "record_id"], "place"
        )

    assert_rows_equal(
        build_batches(losing_first_attempts(readings_df)),
        rows(build_batches(readings_df)),
    )
    assert_rows_equal(
        losing_first_attempts(add_row_numbers(losing_first_attempts(readings_df))),
        rows(add_row_numbers(readings_df)),
    )


def test_retried_write_produces_no_duplicates(spark, tmp_path):
    write_input_file(
        tmp_path / "in", [make_message(n, make_payload()) for n in range(100)], MESSAGE
    )
    enrichers = [*STANDARD_ENRICHERS, losing_first_attempts]
    run_validation(
        spark,
        *build_paths(tmp_path, "in", "out", "quarantine", "checkpoint"),
        enrichers=enrichers
    )
    assert read_table_rows(tmp_path / "out", "record_id") == [(n,) for n in range(100)]
