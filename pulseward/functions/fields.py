"""Patient id resolution and deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions.numbers import as_column

UNKNOWN_PATIENT = "unknown"


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null. Whitespace is not trimmed."""
    text = as_column(text)
    return F.when(text != "", text)


def resolve_patient_id(
    patient_id: Column | str = "patient_id", message_key: Column | str = "msg_key"
) -> Column:
    """Return the patient id, falling back to the message key and then to ``UNKNOWN_PATIENT``."""
    return F.coalesce(
        null_if_empty(patient_id), null_if_empty(message_key), F.lit(UNKNOWN_PATIENT)
    )


def parse_patient_number(code: Column | str) -> Column:
    """Extract the number from a roster code (``P007`` is 7); null for zero or a malformed code."""
    digits = F.regexp_extract(F.replace(code, F.lit("P")), r"\A0*+([0-9]{1,18})\z", 1)
    return null_if_empty(digits).cast("long")


def stable_id(*key_cols: Column | str) -> Column:
    """Hash the key columns into a deterministic 32-digit hex id, so replays produce the same id."""
    return F.md5(F.concat_ws("/", *key_cols))
