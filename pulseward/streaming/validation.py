"""First pipeline service: convert raw device messages into validated, enriched events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators.enrichment import STANDARD_ENRICHERS, Enricher
from pulseward.operators.messages import (
    accepted_events,
    check_messages,
    rejected_messages,
    with_event_payload,
)
from pulseward.operators.validation import ValidationRule
from pulseward.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct_of
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, table_path
from pulseward.sources.topics import publish, stream_messages
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.runner import CATCH_UP, TriggerPolicy, run_stream

# Typed columns published alongside each payload, so most consumers do not need to parse it again.
EVENT_SUMMARY = struct_of(
    record_id=BIGINT,
    message_id=STRING,
    patient_id=STRING,
    event_time=TIMESTAMP,
    heart_rate=DOUBLE,
    temperature=DOUBLE,
    oxygen_saturation=DOUBLE,
    hrv=DOUBLE,
    bmi=DOUBLE,
    activity_level=STRING,
)


def run_validation(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    rules: Sequence[ValidationRule] | None = None,
    enrichers: Sequence[Enricher] = STANDARD_ENRICHERS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Normalise field names, validate and enrich raw messages; publish valid events and quarantine the rest.

    Each event retains its message key and all original fields. See `check_messages` and
    `accepted_events` for the inputs available to custom rules and enrichers.
    """

    def write_batch(messages_df: DataFrame, batch_id: int) -> None:
        with cached(check_messages(messages_df, rules)) as checked_df:
            events_df = with_event_payload(accepted_events(checked_df, enrichers))
            publish(
                events_df.select(
                    *EVENT_SUMMARY.names, "msg_key", "payload", "arrived_at"
                ),
                output,
                batch_id,
            )
            append_micro_batch(rejected_messages(checked_df), quarantine, batch_id)

    run_stream(
        stream_messages(spark, source, pace.batch_limit), write_batch, checkpoint, pace
    )


def validation_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation on the ``sensor_raw`` table and return the published events."""
    run_dir = new_run_dir(spark, "validation")
    run_validation(
        spark,
        table_path(data_dir, "sensor_raw"),
        f"{run_dir}/events",
        f"{run_dir}/quarantine",
        f"{run_dir}/checkpoint",
    )
    return read_output(spark, f"{run_dir}/events", EVENT_SUMMARY).select(
        *EVENT_SUMMARY.names
    )
