"""Decode, validate and enrich raw device messages into events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.clinical import VITAL_RANGES
from pulseward.functions.fields import stable_id
from pulseward.functions.json_text import (
    json_member,
    strip_object_braces,
    build_json_object,
)
from pulseward.functions.times import (
    ISO_JSON_OPTIONS,
    from_epoch_millis,
    format_iso_timestamp,
    parse_timestamp,
)
from pulseward.operators.enrichment import STANDARD_ENRICHERS, Enricher, enrich
from pulseward.operators.validation import (
    ValidationRule,
    error_codes,
    is_timestamp_missing,
    message_rules,
)
from pulseward.schemas import MESSAGE, READING_FIELDS, STRING
from pulseward.sources.payloads import (
    READING_COLUMNS,
    STANDARD_FIELDS,
    canonical_fields,
    decode_payloads,
    reading_columns,
)

_CHECKED_COLUMNS = {
    *MESSAGE.names,
    *READING_COLUMNS,
    "event_time",
    "ts_source",
    "reason",
    "errors",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into reading columns, or set ``reason`` if it is not a JSON object."""

    def parse_reading(payload: dict) -> dict:
        fields = canonical_fields(payload)
        # Drop any processing timestamp from an earlier run; this run sets its own.
        fields.pop("processed_at", None)
        return reading_columns(fields)

    return decode_payloads(messages, parse_reading, **READING_COLUMNS)


def with_event_time(
    decoded_df: DataFrame, fallback_to_arrival: bool = True
) -> DataFrame:
    """Add ``event_time`` and ``ts_source``, which records how it was derived.

    An unrecognized timestamp falls back to the arrival time if ``fallback_to_arrival`` is set, and
    is null otherwise. Strings that look like ISO timestamps but fail to parse never fall back.
    """
    raw_ts, parsed_ts, epoch_ts, ts_source = map(
        F.col, ("timestamp", "_written", "_counted", "ts_source")
    )
    ts_format = (
        F.when(is_timestamp_missing(), "missing")
        .when(
            raw_ts.contains("T"),
            F.when(parsed_ts.isNull(), "iso_unparsed").otherwise("iso"),
        )
        .when(parsed_ts.isNotNull(), "datetime")
        .when(epoch_ts.isNotNull(), "epoch_ms")
        .otherwise("fallback" if fallback_to_arrival else "unreadable")
    )
    event_time = F.when(ts_source == "fallback", F.col("arrived_at")).when(
        ts_source != "missing", F.coalesce(parsed_ts, epoch_ts)
    )
    temp_cols = {
        "_written": parse_timestamp(raw_ts),
        "_counted": from_epoch_millis(F.col("timestamp_number"), raw_ts),
    }
    return (
        decoded_df.withColumns(temp_cols)
        .withColumn("ts_source", ts_format)
        .withColumn("event_time", event_time)
        .drop(*temp_cols)
    )


def check_messages(
    messages: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Decode messages, normalize their field names and validate them. ``reason`` is null for accepted messages.

    Rules can reference the typed reading columns, and all other fields via the JSON object ``extras``.
    ``errors`` lists the codes of the failed rules. Only rejected messages keep their payload.
    """
    rules = message_rules() if rules is None else rules
    raw_vitals = {name: F.col("misfits")[name]["json"] for name in VITAL_RANGES}
    type_mismatches = [
        F.col(name).isNull() & ~value.isin("null", "NaN")
        for name, value in raw_vitals.items()
    ]
    reason = F.coalesce(
        "reason",
        F.when(F.greatest(*type_mismatches), "type_error"),
        F.when(F.lit("NaN").isin(*raw_vitals.values()), "not_a_number"),
        *[F.when(rule.broken, "invalid") for rule in rules],
    )
    validated_df = with_event_time(decode_messages(messages)).withColumn(
        "reason", reason
    )
    return validated_df.withColumns(
        {
            "errors": F.when(
                F.col("reason") == "invalid", error_codes(rules)
            ).otherwise(F.array()),
            "message_id": F.coalesce("message_id", stable_id("record_id", "payload")),
            "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
        }
    )


def rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with the rejection reason and errors."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *MESSAGE.names, "reason", "errors"
    )


def accepted_events(
    validated_df: DataFrame, enrichers: Sequence[Enricher] = STANDARD_ENRICHERS
) -> DataFrame:
    """Return the accepted messages, enriched and with ``timestamp`` as an ISO string.

    Columns added by enrichers become event fields. A value that does not match its column type,
    such as a quoted ``hrv``, is passed through unchanged unless it is a null that was imputed.
    """
    is_iso = F.col("ts_source").isin("iso", "iso_unparsed")
    timestamp = F.when(is_iso, F.col("timestamp")).otherwise(
        format_iso_timestamp("event_time")
    )
    enriched_df = enrich(
        validated_df.filter(F.col("reason").isNull()).withColumn(
            "timestamp", timestamp
        ),
        enrichers,
    )
    null_fields = [F.when(F.isnull(name), name) for name in STANDARD_FIELDS]
    remaining_mismatches = F.map_filter(
        "misfits", lambda name, raw: (raw["json"] != "null") | name.isin(null_fields)
    )
    return enriched_df.withColumn("misfits", remaining_mismatches)


def with_event_payload(events_df: DataFrame) -> DataFrame:
    """Serialize each `accepted_events` row to a JSON ``payload`` with all original and enriched fields."""
    standard_cols = [
        F.when(F.col("misfits")[name].isNull(), F.col(name)).alias(name)
        for name in STANDARD_FIELDS
    ]
    serialized_df = events_df.withColumn(
        "payload",
        F.to_json(
            F.struct(*standard_cols, *_added_columns(events_df)), ISO_JSON_OPTIONS
        ),
    )
    return serialized_df.withColumn(
        "payload",
        build_json_object(
            *_extra_json_members(F.col), strip_object_braces(F.col("payload"))
        ),
    )


def event_feature(name: str) -> Column:
    """Return a model feature of an `accepted_events` row: null if absent, NaN if null or otherwise unusable."""
    return F.coalesce(F.col("misfits")[name]["number"], name)


def with_archived_event(events_df: DataFrame) -> DataFrame:
    """Add an ``event`` struct holding each `accepted_events` row in the archive schema."""
    serialized_df = events_df.withColumn(
        "event", F.to_json(F.struct(*_added_columns(events_df)), ISO_JSON_OPTIONS)
    )
    return serialized_df.withColumn(
        "event",
        _archived_event_struct(
            F.col, F.col("event_time"), strip_object_braces(F.col("event"))
        ),
    )


def archived_element(event: Column) -> Column:
    """Convert a struct of decoded reading columns to the archive schema."""
    raw_ts = event["timestamp"]
    event_time = F.coalesce(
        parse_timestamp(raw_ts), from_epoch_millis(event["timestamp_number"], raw_ts)
    )
    return F.when(event.isNotNull(), _archived_event_struct(event.getField, event_time))


def _archived_event_struct(
    get_column: Callable[[str], Column], event_time: Column, *extra_members: Column
) -> Column:
    def build_field(name: str) -> Column:
        if READING_FIELDS[name] == STRING:
            return get_column(name).alias(name)
        # On a type mismatch, store the number the scorer used so that rescoring gets the same inputs.
        scored_value = get_column("misfits")[name]["number"].try_cast(
            READING_FIELDS[name]
        )
        return F.coalesce(scored_value, get_column(name)).alias(name)

    return F.struct(
        get_column("message_id").alias("message_id"),
        event_time.alias("event_time"),
        *map(build_field, READING_FIELDS),
        build_json_object(*_extra_json_members(get_column), *extra_members).alias(
            "extras"
        ),
    )


def _extra_json_members(get_column: Callable[[str], Column]) -> list[Column]:
    """Return the JSON members for fields whose original value is not preserved in a typed column."""
    mismatched_members = F.transform(
        F.map_entries(get_column("misfits")),
        lambda entry: json_member(entry["key"], entry["value"]["json"]),
    )
    return [strip_object_braces(get_column("extras")), mismatched_members]


def _added_columns(events_df: DataFrame) -> list[str]:
    return [name for name in events_df.columns if name not in _CHECKED_COLUMNS]
