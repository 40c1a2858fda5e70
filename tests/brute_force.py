"""Row-by-row reference implementations in plain Python that compute the jobs' expected output."""

import csv
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from pulseward.schemas import EXPORT_FIELDS, SCORER_INPUTS, STUDY_MEASURES
from pulseward.sources.payloads import SPECIAL_NAMES
from tests.support import EPOCH

VITAL_RANGES = {
    "heart_rate": (30, 250),
    "oxygen_saturation": (70, 100),
    "temperature": (35, 42),
}
INPUTS = [*STUDY_MEASURES, "gender_male"]
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d%s(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?"
DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
MICROSECOND = timedelta(microseconds=1)


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_number(value) -> bool:
    return type(value) in (int, float) and value == value


def is_finite(value) -> bool:
    return is_number(value) and math.isfinite(value)


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def patient_of(row: dict) -> str:
    return row.get("patient_id") or row.get("msg_key") or "unknown"


def decode(payload: str | None) -> dict | str:
    """Return the JSON object parsed from a payload, or an error code."""
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return "bad_json"
    return value if isinstance(value, dict) else "not_object"


def decode_objects(messages: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (row, raw_fields)
        for row in messages
        if isinstance(raw_fields := decode(row["payload"]), dict)
    ]


def canonical_name(name: str) -> str:
    return SPECIAL_NAMES.get(name) or name.lower().translate(
        str.maketrans(" ", "_", "()")
    )


def canonical_fields(raw_fields: dict) -> dict:
    fields = {canonical_name(name): value for name, value in raw_fields.items()}
    if patient_id := as_text(fields.get("patient_id")) or as_text(
        raw_fields.get("Patient ID", raw_fields.get("patient id"))
    ):
        fields["patient_id"] = patient_id
    return fields


def parse_timestamp(value) -> datetime | None:
    patterns = (
        TIMESTAMP_PATTERN % "T" + r"(Z|[+-]\d\d:\d\d)?",
        TIMESTAMP_PATTERN % " ",
    )
    if not isinstance(value, str) or not any(
        re.fullmatch(pattern, value, re.ASCII) for pattern in patterns
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def resolve_event_time(value, arrived_at: datetime) -> tuple[str, datetime | None]:
    if value is None or value == "" or (is_number(value) and value == 0):
        return "missing", None
    timestamp = parse_timestamp(value)
    if isinstance(value, str) and "T" in value:
        return ("iso" if timestamp else "iso_unparsed"), timestamp
    if timestamp:
        return "datetime", timestamp
    is_numeric = is_finite(value) or (
        isinstance(value, str) and value.isascii() and value.isdigit()
    )
    if is_numeric and -62135596800000 <= int(value) < 253402300800000:
        return "epoch_ms", EPOCH + timedelta(milliseconds=int(value))
    return "fallback", arrived_at


def rejection_reason(row: dict) -> tuple[str, list[str]] | None:
    decoded = decode(row["payload"])
    if isinstance(decoded, str):
        return decoded, []
    fields = canonical_fields(decoded)
    vitals = {
        name: fields[name] for name in VITAL_RANGES if fields.get(name) is not None
    }
    if any(type(value) not in (int, float) for value in vitals.values()):
        return "type_error", []
    if not all(map(is_number, vitals.values())):
        return "not_a_number", []
    required_checks = {
        "patient_id_missing": not fields.get("patient_id"),
        "message_id_missing": fields.get("message_id") == "",
        "timestamp_missing": resolve_event_time(fields.get("timestamp"), None)[0]
        == "missing",
        "heart_rate_invalid": vitals.get("heart_rate", 0) <= 0,
    }
    errors = [code for code, failed in required_checks.items() if failed][:1]
    errors += [
        f"{name}_range"
        for name, value in vitals.items()
        if not VITAL_RANGES[name][0] <= value <= VITAL_RANGES[name][1]
    ]
    return ("invalid", errors) if errors else None


def accepted_messages(messages: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (row, canonical_fields(raw_fields))
        for row, raw_fields in decode_objects(messages)
        if not rejection_reason(row)
    ]


def round_two_places(value: float) -> float:
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def json_features(event: dict) -> list[float | None]:
    """Extract an event's scoring features, with None for each invalid value."""
    values = [event.get(name, 0) for name in SCORER_INPUTS]
    values = [
        float(value) if isinstance(value, str) and DECIMAL.fullmatch(value) else value
        for value in values
    ]
    return [float(value) if is_finite(value) else None for value in values]


def request_error(payload: str | None) -> tuple[str, int | None, str | None] | None:
    envelope = decode(payload)
    if isinstance(envelope, str):
        return envelope, None, None
    events = envelope.get("events")
    if events is None or events == []:
        return "empty_batch", None, None
    if not isinstance(events, list) or not all(
        isinstance(event, dict) for event in events
    ):
        return "bad_events", None, None
    for index, features in enumerate(map(json_features, events)):
        if None in features:
            return "bad_feature", index, SCORER_INPUTS[features.index(None)]
    return None


def run_model(model: dict, features) -> float:
    if not all(map(math.isfinite, features)):
        return 0.0
    if "arrays" not in model:
        model["arrays"] = [
            (layer["activation"], np.array(layer["weights"]), layer["bias"])
            for layer in model["layers"]
        ]
    x = np.array(features, float)
    for activation, weights, bias in model["arrays"]:
        x = weights @ x + bias
        if activation != "none":
            x = x.clip(0) if activation == "relu" else np.exp(-np.logaddexp(0, -x))
    return float(x[0])


def typed_features(row: dict | None) -> list[float]:
    return [float((row or {}).get(name) or 0) for name in SCORER_INPUTS]


def valid_readings(readings: list[dict]) -> list[dict]:
    """Return the valid readings, imputing missing heart rate variability from the heart rate."""
    return [
        {**row, "hrv": 6000 / row["heart_rate"] if row["hrv"] is None else row["hrv"]}
        for row in readings
        if row["patient_id"]
        and row["message_id"] != ""
        and row["event_time"]
        and row["heart_rate"] is not None
        if all(
            row[name] is None or low <= row[name] <= high
            for name, (low, high) in VITAL_RANGES.items()
        )
    ]


def split_into_batches(
    timestamps: list[int], window: int, timer_interval: int | None
) -> list[tuple[list[int], int | None]]:
    """Split one patient's sorted timestamps into batches, returning each batch's indices and close time."""
    batches = []
    pending = list(enumerate(timestamps))[::-1]
    while pending:
        index, timestamp = pending.pop()
        indices, window_end = [index], timestamp + window
        timeout_at = (
            timer_interval and -(-window_end // timer_interval) * timer_interval
        )
        while (
            timestamp < window_end
            and pending
            and (timeout_at is None or pending[-1][1] < timeout_at)
        ):
            index, timestamp = pending.pop()
            indices.append(index)
        batches.append((indices, timestamp if timestamp >= window_end else timeout_at))
    return batches


def compute_anchored_batches(
    records: list[dict],
    time_column: str,
    window_seconds: float,
    timer_interval: int | None,
):
    """Yield the patient id, batch number, rows and close time of each batch."""
    for patient_id, patient_rows in group_by(records, patient_of).items():
        patient_rows.sort(key=lambda row: (row[time_column], row["record_id"]))
        timestamps = [(row[time_column] - EPOCH) // MICROSECOND for row in patient_rows]
        for batch_number, (indices, closed_at) in enumerate(
            split_into_batches(timestamps, int(window_seconds * 10**6), timer_interval),
            1,
        ):
            yield patient_id, batch_number, [
                patient_rows[index] for index in indices
            ], closed_at and EPOCH + closed_at * MICROSECOND


def parse_csv_line(line: str) -> dict | str:
    """Parse a CSV line into typed fields, or return ``skipped`` or ``rejected``."""
    if not line or line.startswith("Patient ID,"):
        return "skipped"
    try:
        cells = next(csv.reader([line], strict=True))
    except csv.Error:
        return "rejected"
    if len(cells) != len(EXPORT_FIELDS) or any(
        '"' in c and c.replace('"', '""') not in line for c in cells
    ):
        return "rejected"
    row = {}
    for (name, data_type), cell in zip(EXPORT_FIELDS.items(), cells):
        bits = {"int": 31, "bigint": 63}.get(data_type.simpleString())
        if cell in ("", "NA", "N/A", "NaN", "null"):
            row[name] = None
        elif data_type.simpleString() == "string":
            row[name] = cell
        elif (
            bits
            and re.fullmatch(r" *[+-]?[0-9]+ *", cell)
            and -(2**bits) <= int(cell) < 2**bits
        ):
            row[name] = int(cell)
        elif not bits and DECIMAL.fullmatch(cell):
            row[name] = float(cell)
        else:
            return "rejected"
    return row


def deduplicate_export_rows(export_rows: list[dict]) -> list[dict]:
    groups = group_by(
        sorted(export_rows, key=lambda row: row["row_no"]),
        lambda row: repr([row[n] for n in EXPORT_FIELDS]),
    )
    return [
        {**first, "gender_male": int(first["gender"] == "Male")}
        for first, *_ in groups.values()
    ]


def prepare_regression_rows(export_rows: list[dict]) -> list[dict]:
    return [
        row
        for row in deduplicate_export_rows(export_rows)
        if all(is_finite(row[name]) for name in ["respiratory_rate", *INPUTS])
    ]


def prepare_labelled_rows(export_rows: list[dict]) -> list[dict]:
    known_risk_rows = [
        row
        for row in deduplicate_export_rows(export_rows)
        if row["risk_category"] in ("High Risk", "Low Risk")
    ]
    labelled_rows = [
        {
            **row,
            "hrv": row["derived_hrv"],
            "label": int(row["risk_category"] == "High Risk"),
        }
        for row in known_risk_rows
    ]
    return [
        row
        for row in labelled_rows
        if all(is_finite(row[name]) for name in SCORER_INPUTS)
    ]


def build_feature_matrix(records: list[dict], feature_names) -> np.ndarray:
    return np.array([[row[name] for name in feature_names] for row in records], float)


def add_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def compute_roc_auc(scores, labels) -> float:
    scores, labels = np.array(scores), np.array(labels, bool)
    negatives = scores[~labels]
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in scores[labels]
            ]
        )
    )


def estimate_kernel_density(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
