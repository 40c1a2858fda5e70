"""Decode JSON payloads into typed columns.

Producers send standard JSON plus unquoted ``NaN`` and ``Infinity``, sometimes with duplicate keys.
Spark's built-in parsers cannot validate this: ``parse_json`` rejects such messages and loses field
order, while ``from_json`` ignores trailing text and cannot distinguish null from missing fields.
Each payload is therefore parsed once in Python, in Arrow batches and without a shuffle. All
business rules are column expressions over the decoded output.
"""

import json
import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType
from pyspark.sql.pandas.types import to_arrow_type

from pulseward.functions.numbers import DECIMAL_TEXT
from pulseward.operators.layout import repartition_to_cores
from pulseward.schemas import DOUBLE, INT, READING_FIELDS, STRING, struct_of

BAD_JSON, NOT_OBJECT = "bad_json", "not_object"

# Field aliases whose canonical name cannot be derived by snake-casing.
SPECIAL_NAMES = {
    "Body Temperature": "temperature",
    "Systolic Blood Pressure": "blood_pressure_systolic",
    "Diastolic Blood Pressure": "blood_pressure_diastolic",
    "Derived_HRV": "hrv",
    "Derived_Pulse_Pressure": "pulse_pressure",
    "Derived_BMI": "bmi",
    "Derived_MAP": "map",
}

STANDARD_FIELDS = {
    "message_id": STRING,
    "patient_id": STRING,
    "timestamp": STRING,
    **READING_FIELDS,
}

# Output schema of `reading_columns`.
READING_COLUMNS = {
    **STANDARD_FIELDS,
    "timestamp_number": DOUBLE,
    "misfits": MapType(STRING, struct_of(json=STRING, number=DOUBLE)),
    "extras": STRING,
}

to_json = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
).encode

_NUMERIC_TYPES = (float, int)
_ACCEPTED_TYPES = {
    name: {STRING: (str,), INT: (int,), DOUBLE: _NUMERIC_TYPES}[data_type]
    for name, data_type in STANDARD_FIELDS.items()
}
_STANDARD_FIELD_NAMES = frozenset(STANDARD_FIELDS)
_NAME_CACHE_SIZE = 1000
_DECIMAL = re.compile(DECIMAL_TEXT)
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


def decode_payloads(
    messages: DataFrame, extract_fn: Callable[[dict], dict], **columns: DataType
) -> DataFrame:
    """Add the columns that ``extract_fn`` returns for each JSON object, and a ``reason`` for invalid payloads."""
    schema = struct_of(reason=STRING, **columns)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def decode(payloads: pa.Array) -> pa.Array:
        return pa.array(
            _iter_decoded_payloads(
                payloads.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
                extract_fn,
            ),
            arrow_type,
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its output.
    decoded = decode.asNondeterministic()("payload").alias("_decoded")
    return (
        repartition_to_cores(messages, "record_id")
        .select("*", decoded)
        .select(*messages.columns, "_decoded.*")
    )


def _iter_decoded_payloads(
    payloads: Iterable[bytes | None], extract_fn: Callable[[dict], dict]
) -> Iterator[dict]:
    # JSON does not limit the number of digits in a number.
    sys.set_int_max_str_digits(0)
    parse = json.JSONDecoder().raw_decode
    for payload in payloads:
        try:
            text = (payload or b"").decode().strip(" \t\r\n")
            value, end = parse(text)
            if "\\" in text and _SURROGATE_ESCAPE.search(text):
                # Unpaired surrogates cannot be encoded as UTF-8, so replace them with "?".
                value = json.loads(to_json(value).encode(errors="replace"))
            if end < len(text):
                yield {"reason": BAD_JSON}
            else:
                yield (
                    extract_fn(value) if type(value) is dict else {"reason": NOT_OBJECT}
                )
        except (ValueError, RecursionError):
            yield {"reason": BAD_JSON}


def canonical_name(name: str) -> str:
    """Normalize a producer's field name to its canonical form."""
    return SPECIAL_NAMES.get(name) or name.lower().replace(" ", "_").replace(
        "(", ""
    ).replace(")", "")


class _CanonicalNameCache(dict):
    """Bounded cache for `canonical_name`, since a feed repeats the same few field names."""

    def __missing__(self, name: str) -> str:
        if len(self) >= _NAME_CACHE_SIZE:
            self.clear()
        return self.setdefault(name, canonical_name(name))


_CANONICAL_NAME_CACHE = _CanonicalNameCache()


def canonical_fields(raw_fields: dict) -> dict:
    """Canonicalize field names, keeping the last value on a collision, and convert the patient ID to a string."""
    is_canonical = _STANDARD_FIELD_NAMES.issuperset(raw_fields)
    fields = (
        raw_fields
        if is_canonical
        else {_CANONICAL_NAME_CACHE[name]: value for name, value in raw_fields.items()}
    )
    # An empty ID under one alias may shadow a valid ID under another.
    patient_id = as_text(fields.get("patient_id")) or as_text(
        raw_fields.get("Patient ID", raw_fields.get("patient id"))
    )
    if patient_id:
        fields["patient_id"] = patient_id
    return fields


def reading_columns(fields: dict) -> dict:
    """Map a JSON object's fields to reading columns without dropping any.

    Values that cannot round-trip through their column, such as null, NaN or quoted numbers, are
    recorded in ``misfits``. Unknown fields are collected in the JSON object ``extras``. A non-string
    timestamp is stored in ``timestamp_number``, which is NaN for non-numeric values.
    """
    columns, mismatches, extras = {}, {}, {}
    for name, value in fields.items():
        accepted_types = _ACCEPTED_TYPES.get(name)
        value_type = type(value)
        if accepted_types is None:
            extras[name] = value
        elif value_type in accepted_types and (value_type is str or -1e9 < value < 1e9):
            columns[name] = value
        elif name == "timestamp":
            columns["timestamp_number"] = (
                None if value is None else lenient_number(value)
            )
        else:
            mismatches[name] = {"json": to_json(value), "number": lenient_number(value)}
            columns[name] = (
                as_text(value)
                if str in accepted_types
                else as_number(value) if float in accepted_types else None
            )
    if mismatches:
        columns["misfits"] = mismatches
    if extras:
        columns["extras"] = to_json(extras)
    return columns


def as_text(value: object) -> str | None:
    """Return strings and None unchanged, and serialize any other value as JSON."""
    return value if value is None or type(value) is str else to_json(value)


def as_number(value: object) -> float | None:
    """Convert a JSON number to a float. Returns None for NaN, quoted numbers and all other values."""
    if type(value) not in _NUMERIC_TYPES:
        return None
    try:
        return None if math.isnan(value) else float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def lenient_number(value: object) -> float:
    """Convert a JSON number or decimal string to a float. Returns NaN for anything else."""
    if type(value) is float:
        return value
    number = (
        float(value)
        if type(value) is str and _DECIMAL.fullmatch(value)
        else as_number(value)
    )
    return math.nan if number is None else number
