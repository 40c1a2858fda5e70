"""Validation rules as column expressions, so that any list of them runs in one pass."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.clinical import VITAL_RANGES
from pulseward.functions.fields import null_if_empty
from pulseward.functions.numbers import finite_or_null

# Error messages for missing required fields, in evaluation order.
REQUIRED_MESSAGES = {
    "patient_id_missing": "Patient ID is required",
    "message_id_missing": "Message ID is required",
    "timestamp_missing": "Timestamp is required",
    "heart_rate_invalid": "Valid heart rate is required",
}

# Error message templates for out-of-range vital signs.
RANGE_MESSAGES = {
    "heart_rate": "Heart rate out of range: %.1f",
    "oxygen_saturation": "Oxygen saturation out of range: %.1f",
    "temperature": "Temperature out of range: %.1f",
}


class ValidationRule(NamedTuple):
    """A named condition under which a row is invalid.

    Attributes:
        code: Identifier of the rule in quarantine output and summaries.
        broken: True where a row fails the rule. Null counts as passing.
        message: Human-readable error message. Defaults to the code.
        group: Optional rule group. Only the first failed rule in each group is reported.
    """

    code: str
    broken: Column
    message: Column | str | None = None
    group: str | None = None


def _standard_rules(
    timestamp_missing: Column, get_vital: Callable[[str], Column]
) -> list[ValidationRule]:
    missing_conditions = {
        "patient_id_missing": null_if_empty("patient_id").isNull(),
        # A null ID is replaced with a generated one; an empty ID is a producer error.
        "message_id_missing": F.col("message_id") == "",
        "timestamp_missing": timestamp_missing,
        "heart_rate_invalid": F.col("heart_rate").isNull()
        | (get_vital("heart_rate") <= 0),
    }
    required_rules = [
        ValidationRule(code, missing_conditions[code], message, "required")
        for code, message in REQUIRED_MESSAGES.items()
    ]
    range_rules = [
        ValidationRule(
            f"{name}_range",
            ~get_vital(name).between(*bounds),
            F.format_string(RANGE_MESSAGES[name], name),
        )
        for name, bounds in VITAL_RANGES.items()
    ]
    return required_rules + range_rules


def reading_rules() -> list[ValidationRule]:
    """Return the rules for typed readings, which report NaN and infinity as a separate error."""
    has_non_finite = (
        F.greatest(*[F.abs(F.col(name)) for name in VITAL_RANGES]) >= math.inf
    )
    return [
        *_standard_rules(F.col("event_time").isNull(), finite_or_null),
        ValidationRule("not_a_number", has_non_finite, "Vital sign is not a number"),
    ]


def is_timestamp_missing() -> Column:
    """Return whether a decoded message's timestamp is absent, null, empty or the number 0."""
    return null_if_empty("timestamp").isNull() & (F.zeroifnull("timestamp_number") == 0)


def message_rules() -> list[ValidationRule]:
    """Return the rules for decoded messages, whose timestamp must be present but need not be parseable."""
    return _standard_rules(is_timestamp_missing(), F.col)


def error_codes(rules: Sequence[ValidationRule]) -> Column:
    """Return the codes of the failed rules in rule order, at most one per group."""
    return error_messages([rule._replace(message=None) for rule in rules])


def error_messages(rules: Sequence[ValidationRule]) -> Column:
    """Return the messages of the failed rules in rule order, at most one per group."""
    errors_by_group = defaultdict(list)
    for code, is_violated, message, group in rules:
        errors_by_group[group or code].append(
            F.when(is_violated, code if message is None else message)
        )
    return F.array_compact(
        F.array(*[F.coalesce(*errors) for errors in errors_by_group.values()]).cast(
            "array<string>"
        )
    )


def validate_readings(
    readings_df: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add an ``errors`` array and an ``is_valid`` flag to each reading."""
    validated_df = readings_df.withColumn(
        "errors", error_messages(reading_rules() if rules is None else rules)
    )
    return validated_df.withColumn("is_valid", F.size("errors") == 0)


def is_valid_reading() -> Column:
    """Return whether a reading passes all `reading_rules`, in a form that supports Parquet predicate pushdown."""
    is_valid = (
        F.col("patient_id").isNotNull()
        & (F.col("patient_id") != "")
        & ~F.col("message_id").eqNullSafe("")
        & F.col("event_time").isNotNull()
        & F.col("heart_rate").isNotNull()
    )
    for name, bounds in VITAL_RANGES.items():
        is_valid &= F.col(name).isNull() | F.col(name).between(*bounds)
    return is_valid
