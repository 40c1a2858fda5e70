"""Reports on the raw message feeds: payload contents, normalization and rejected messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from pulseward.functions.fields import null_if_empty, resolve_patient_id
from pulseward.functions.numbers import finite_or_null
from pulseward.operators.envelopes import validate_requests, rejected_requests
from pulseward.operators.messages import (
    check_messages,
    rejected_messages,
    with_event_time,
)
from pulseward.schemas import DOUBLE, INT, MESSAGE, STRING
from pulseward.sources.payloads import (
    as_number,
    canonical_fields,
    canonical_name,
    decode_payloads,
    reading_columns,
    to_json,
)
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import read_output, read_table, table_path
from pulseward.sources.workspace import new_run_dir

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def _read_json_objects(
    spark: SparkSession,
    data_dir: str,
    read: Callable[[dict], dict],
    **columns: DataType,
) -> DataFrame:
    """Read the raw messages that are JSON objects, valid or not, extracting only the requested columns."""
    decoded = decode_payloads(
        read_table(spark, data_dir, "sensor_raw"), read, **columns
    )
    return decoded.where(F.col("reason").isNull())


def run_quarantine(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rebuild the ``quarantine`` table from a stored feed, so that no rejected message is silently dropped."""
    rejected = rejected_messages(
        check_messages(spark.read.schema(MESSAGE).parquet(source))
    )
    overwrite_table(rejected, f"{output}/quarantine")
    return read_output(spark, f"{output}/quarantine", rejected.schema)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw message that fails validation, with its rejection reason and all rule errors."""
    return run_quarantine(
        spark, table_path(data_dir, "sensor_raw"), new_run_dir(spark, "quarantine")
    ).drop("arrived_at")


def message_field_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message's field names and count the resulting name collisions."""

    def normalize_fields(payload: dict) -> dict:
        fields = canonical_fields(payload)
        return {
            "field_names": sorted(fields),
            "clash_count": len(payload) - len(fields),
            "patient_id": fields.get("patient_id") or None,
            "heart_rate": as_number(fields.get("heart_rate")),
            "normalized": to_json(fields),
        }

    columns = {
        "field_names": ArrayType(STRING),
        "clash_count": INT,
        "patient_id": STRING,
        "heart_rate": DOUBLE,
        "normalized": STRING,
    }
    normalized = _read_json_objects(
        spark, data_dir, normalize_fields, **columns
    ).select("record_id", *columns)
    return normalized.withColumn("heart_rate", finite_or_null("heart_rate"))


def _read_message_times(
    spark: SparkSession, data_dir: str, guess_unreadable: bool
) -> DataFrame:
    def extract_timestamp(payload: dict) -> dict:
        return reading_columns(
            {"timestamp": canonical_fields(payload).get("timestamp")}
        )

    messages = _read_json_objects(
        spark, data_dir, extract_timestamp, timestamp=STRING, timestamp_number=DOUBLE
    )
    unparsed_text = F.when(
        F.col("ts_source").isin("iso_unparsed", "fallback", "unreadable"),
        F.col("timestamp"),
    )
    timestamped = with_event_time(messages, guess_unreadable)
    return timestamped.select(
        "record_id", "ts_source", "event_time", unparsed_text.alias("kept_text")
    )


def message_timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's UTC event time and its source, falling back to arrival time if unparseable."""
    return _read_message_times(spark, data_dir, guess_unreadable=True)


def message_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time, leaving unparseable timestamps null and keeping their raw text."""
    return _read_message_times(spark, data_dir, guess_unreadable=False)


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's schema: every raw field name and JSON type, and when it was first and last seen.

    Most messages share the same field names and types, so these arrays are aggregated before being exploded.
    """

    def extract_schema(payload: dict) -> dict:
        return {
            "raw_name": list(payload),
            "json_type": [
                _JSON_TYPES.get(type(value), "null") for value in payload.values()
            ],
        }

    schema_stats = (
        _read_json_objects(
            spark,
            data_dir,
            extract_schema,
            raw_name=ArrayType(STRING),
            json_type=ArrayType(STRING),
        )
        .groupBy("raw_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    field_stats = (
        schema_stats.select(
            F.inline(F.arrays_zip("raw_name", "json_type")), "records", "first", "last"
        )
        .groupBy("raw_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    canonical_name_col = F.pandas_udf(lambda names: names.map(canonical_name), STRING)(
        "raw_name"
    ).alias("canonical_name")
    return field_stats.select(
        "raw_name",
        "json_type",
        canonical_name_col,
        "record_count",
        "first_seen",
        "last_seen",
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's messages by ID source (payload or key). A key/payload mismatch breaks message ordering."""

    def extract_patient_id(payload: dict) -> dict:
        return {"patient_id": canonical_fields(payload).get("patient_id")}

    payload_patient_id = null_if_empty("patient_id")
    key = null_if_empty("msg_key")
    messages = _read_json_objects(
        spark, data_dir, extract_patient_id, patient_id=STRING
    )
    return messages.groupBy(resolve_patient_id().alias("patient_id")).agg(
        F.count("*").alias("record_count"),
        F.count(payload_patient_id).alias("from_payload"),
        F.count_if(payload_patient_id.isNull() & key.isNotNull()).alias("from_key"),
        F.count_if(key.isNull()).alias("keyless_count"),
        F.count_if(payload_patient_id != key).alias("mismatch_count"),
    )


def inference_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch requests that cannot be scored, with the first invalid event and feature."""
    validated = validate_requests(
        read_table(spark, data_dir, "inference_request"), keep_events=False
    )
    return rejected_requests(validated).select(
        "record_id", "patient_id", "reason", "event_index", "feature_name"
    )
