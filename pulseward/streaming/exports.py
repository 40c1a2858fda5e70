"""Incrementally ingest study exports from a landing directory, loading each file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulseward.schemas import BIGINT, CSV_LINE, STRING, struct_of
from pulseward.sources.csv_exports import (
    build_load_ledger,
    loaded_rows,
    parse_by_header,
    parse_lines,
    rejected_lines,
)
from pulseward.sources.csv_lines import with_line_numbers, stream_text
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, stream_files, table_path
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.runner import CATCH_UP, TriggerPolicy, run_stream

LEDGER = struct_of(
    file_name=STRING,
    skipped_count=BIGINT,
    rejected_count=BIGINT,
    loaded_count=BIGINT,
    patient_count=BIGINT,
)


def load_line_stream(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Parse a stream of lines and append to the ``rows``, ``quarantine`` and ``ledger`` tables under ``output``.

    All lines of a file must arrive in the same micro-batch. The ledger is written last, so any
    file it lists is fully loaded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse(batch_df)) as parsed_df:
            append_micro_batch(loaded_rows(parsed_df), f"{output}/rows", batch_id)
            append_micro_batch(
                rejected_lines(parsed_df), f"{output}/quarantine", batch_id
            )
            append_micro_batch(
                build_load_ledger(parsed_df), f"{output}/ledger", batch_id
            )

    run_stream(lines, process_batch, checkpoint, pace)


def run_export_watch(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Load new CSV files from a directory, mapping columns by header name, and record each file in the ledger."""
    text_stream = stream_text(spark, source, pace.batch_limit)
    load_line_stream(
        text_stream,
        lambda df: parse_by_header(with_line_numbers(df)),
        output,
        checkpoint,
        pace,
    )


def csv_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored export files through the loader and return its ledger."""
    run_dir = new_run_dir(spark, "exports")
    lines = stream_files(
        spark, table_path(data_dir, "vitals_csv"), CSV_LINE, whole=True
    )
    load_line_stream(lines, parse_lines, run_dir, f"{run_dir}/checkpoint")
    return read_output(spark, f"{run_dir}/ledger", LEDGER).select(*LEDGER.names)
