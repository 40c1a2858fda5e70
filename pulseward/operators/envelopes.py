"""Encode and decode the JSON messages exchanged between services: events, scoring requests and results."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pulseward.functions.fields import resolve_patient_id
from pulseward.functions.json_text import build_json_object, quote_json_string
from pulseward.functions.numbers import finite_or_null
from pulseward.functions.times import (
    ISO_JSON_OPTIONS,
    to_epoch_seconds,
    from_epoch_seconds,
)
from pulseward.learning.dense import DenseNetwork
from pulseward.operators.messages import archived_element
from pulseward.operators.scoring import batch_predictions
from pulseward.schemas import (
    DOUBLE,
    MESSAGE,
    PREDICTION,
    READING_FIELDS,
    SCORER_INPUTS,
    STRING,
    struct_of,
)
from pulseward.sources.payloads import (
    READING_COLUMNS,
    STANDARD_FIELDS,
    as_number,
    as_text,
    decode_payloads,
    lenient_number,
    reading_columns,
    to_json,
)


def event_struct(get_column: Callable[[str], Column] = F.col) -> Column:
    """Build a struct from a typed reading, using the JSON field names and order."""
    return F.struct(
        *[
            get_column("event_time" if name == "timestamp" else name).alias(name)
            for name in STANDARD_FIELDS
        ]
    )


def reading_payload(explicit_nulls: bool = True) -> Column:
    """Serialize a typed reading to standard JSON, treating NaN and infinity as null."""

    def sanitize_column(name: str) -> Column:
        return (
            finite_or_null(name) if READING_FIELDS.get(name) == DOUBLE else F.col(name)
        )

    return F.to_json(
        event_struct(sanitize_column),
        {**ISO_JSON_OPTIONS, "ignoreNullFields": str(not explicit_nulls)},
    )


def assign_patient_ids(messages: DataFrame) -> DataFrame:
    """Add each event message's ``patient_id``, and a ``reason`` if its payload is not a JSON object."""
    decoded_df = decode_payloads(
        messages,
        lambda sent: {"patient_id": as_text(sent.get("patient_id"))},
        patient_id=STRING,
    )
    return decoded_df.withColumn("patient_id", resolve_patient_id())


def build_request_messages(batches: DataFrame, events_json: Column) -> DataFrame:
    """Build a scoring request from each closed batch, keyed by patient and identified by its first record id."""
    envelope = build_json_object(
        patient_id=quote_json_string("patient_id"),
        events=events_json,
        batch_size=F.size("members"),
        timestamp=to_epoch_seconds("closed_at"),
    )
    return batches.select(
        F.col("members")[0]["record_id"].alias("record_id"),
        F.col("patient_id").alias("msg_key"),
        envelope.alias("payload"),
        F.col("closed_at").alias("arrived_at"),
        "opened_at",
        F.col("members.record_id").alias("record_ids"),
    )


def validate_requests(
    messages: DataFrame,
    feature_names: Sequence[str] = SCORER_INPUTS,
    keep_events: bool = True,
) -> DataFrame:
    """Decode scoring requests into ``features``, one vector per event, with missing features defaulting to 0.

    ``reason`` is null for valid requests. Rejected requests keep their payload, and
    ``event_index`` and ``feature_name`` identify the first value that is not a finite number.
    """

    def parse_request(sent: dict) -> dict:
        events = sent.get("events")
        request = {"patient_id": as_text(sent.get("patient_id"))}
        if events is None or events == []:
            return request | {"reason": "empty_batch"}
        if type(events) is not list or set(map(type, events)) != {dict}:
            return request | {"reason": "bad_events"}
        features = [
            [lenient_number(event.get(name, 0.0)) for name in feature_names]
            for event in events
        ]
        for event_index, vector in enumerate(features):
            if not all(is_finite := list(map(math.isfinite, vector))):
                error_details = {
                    "event_index": event_index,
                    "feature_name": feature_names[is_finite.index(False)],
                }
                return request | error_details | {"reason": "bad_feature"}
        if keep_events:
            request["features"] = features
            request["message_ids"] = [
                as_text(event.get("message_id")) for event in events
            ]
            request["events_json"], request["timestamp_json"] = to_json(
                events
            ), to_json(sent.get("timestamp"))
        return request

    decoded_df = decode_payloads(
        messages,
        parse_request,
        patient_id=STRING,
        event_index=IntegerType(),
        feature_name=STRING,
        features=ArrayType(ArrayType(DOUBLE)),
        message_ids=ArrayType(STRING),
        events_json=STRING,
        timestamp_json=STRING,
    )
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return decoded_df.withColumns(
        {"patient_id": resolve_patient_id(), "payload": rejected_payload}
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, unchanged, with their error details."""
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        *MESSAGE.names, "patient_id", "reason", "event_index", "feature_name"
    )


def build_result_messages(validated_df: DataFrame, network: DenseNetwork) -> DataFrame:
    """Score the valid requests. Events and timestamp pass through; prediction i corresponds to event i.

    ``message_ids`` and ``predictions`` are also returned as columns, so most consumers need not parse the payload.
    """
    accepted_df = validated_df.filter(F.col("reason").isNull())
    envelope = build_json_object(
        patient_id=quote_json_string("patient_id"),
        batch_size=F.size("predictions"),
        events=F.col("events_json"),
        predictions=F.to_json("predictions"),
        timestamp=F.col("timestamp_json"),
    )
    return accepted_df.withColumn(
        "predictions", batch_predictions(network, F.col("features"))
    ).select(
        "record_id",
        F.col("patient_id").alias("msg_key"),
        envelope.alias("payload"),
        "arrived_at",
        "message_ids",
        "predictions",
    )


def decode_results(messages: DataFrame) -> DataFrame:
    """Decode result messages into typed scored batches. ``reason`` is null if the payload is a JSON object."""
    decoded_df = decode_payloads(
        messages,
        _result_columns,
        patient_id=STRING,
        batch_size=DOUBLE,
        batch_time=DOUBLE,
        events=ArrayType(struct_of(**READING_COLUMNS)),
        predictions=ArrayType(PREDICTION),
    )
    return decoded_df.withColumns(
        {
            "batch_size": F.col("batch_size").try_cast("int"),
            "batch_time": from_epoch_seconds(F.col("batch_time")),
            "events": F.transform("events", archived_element),
        }
    )


def _result_columns(sent: dict) -> dict:
    return {
        "patient_id": as_text(sent.get("patient_id")),
        "batch_size": as_number(sent.get("batch_size")),
        "batch_time": as_number(sent.get("timestamp")),
        "events": _parse_object_array(sent.get("events"), reading_columns),
        "predictions": _parse_object_array(
            sent.get("predictions"), _prediction_columns
        ),
    }


def _prediction_columns(sent: dict) -> dict:
    anomaly = sent.get("anomaly")
    return {
        "anomaly": anomaly if type(anomaly) is bool else None,
        "score": as_number(sent.get("score")),
        "risk_level": as_text(sent.get("risk_level")),
    }


def _parse_object_array(
    items: object, parse_item: Callable[[dict], dict]
) -> list | None:
    """Parse each object in a JSON array. Other elements become null to keep events and predictions aligned."""
    return (
        [parse_item(item) if type(item) is dict else None for item in items]
        if type(items) is list
        else None
    )
