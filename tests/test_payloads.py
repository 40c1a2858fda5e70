"""Tests that arbitrary JSON payloads round-trip through typed columns."""

import json
import math
import random

from pyspark.sql import functions as F

from pulseward.operators.enrichment import stamp_processed_at
from pulseward.operators.messages import (
    accepted_events,
    check_messages,
    decode_messages,
    with_event_payload,
)
from pulseward.schemas import MESSAGE, READING_FIELDS
from tests import brute_force
from tests.support import (
    timestamp_at,
    frame,
    make_message,
    make_payload,
    rows,
    is_approx_equal,
)

SCALARS = [None, True, False, 0, -1, 1.5, -2e-7, 10**25, math.nan, math.inf, -math.inf]
TEXTS = [
    "",
    "a",
    "|",
    "1|",
    "null",
    "NaN",
    '"',
    "\\",
    '\\"',
    ":",
    "{[",
    "é😀",
    "\n\x00",
    "$1",
    "\u2028",
]
JSON_FRAGMENTS = [
    *'{}[],:"\\ \t\n\x0b01.eE+-|x',
    "null",
    "true",
    "NaN",
    "Infinity",
    "INF",
    "]}",
    '{"a":',
    ",null]}",
]


def generate_json_value(rng: random.Random, depth: int):
    type_draw = rng.random()
    if depth and type_draw < 0.6:
        return {
            rng.choice(TEXTS): generate_json_value(rng, depth - 1)
            for _ in range(rng.randrange(4))
        }
    if depth and type_draw < 0.75:
        return [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(SCALARS + TEXTS)


def generate_fuzzed_json(rng: random.Random) -> str:
    """Generate a random JSON string, deliberately corrupted in most cases."""
    text = json.dumps(
        generate_json_value(rng, 3),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *JSON_FRAGMENTS])
            + text[position + rng.randrange(3) :]
        )
    return text


def replace_lone_surrogates(value):
    """Replace lone surrogates, which Python strings allow but UTF-8 cannot encode, with question marks."""
    return json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))


def build_event_payloads(spark, payloads: list[str], enrichers) -> list[str]:
    messages_df = frame(
        spark, [make_message(n, payload) for n, payload in enumerate(payloads)], MESSAGE
    )
    events_df = accepted_events(check_messages(messages_df), enrichers)
    return [
        payload
        for _, payload in sorted(
            with_event_payload(events_df).select("record_id", "payload").collect()
        )
    ]


def test_fuzzed_payloads_decode_and_serialize_consistently_with_python_parser(spark):
    rng = random.Random(7)
    payloads = [generate_fuzzed_json(rng) for _ in range(12_000)]
    decoded_df = decode_messages(
        frame(
            spark,
            [make_message(n, payload) for n, payload in enumerate(payloads)],
            MESSAGE,
        )
    )
    seen_reasons = set()
    for row in rows(
        with_event_payload(decoded_df).select("record_id", "reason", "payload")
    ):
        seen_reasons.add(row["reason"])
        reference = replace_lone_surrogates(
            brute_force.decode(payloads[row["record_id"]])
        )
        expected = (
            brute_force.canonical_fields(reference)
            if isinstance(reference, dict)
            else reference
        )
        assert is_approx_equal(
            row["reason"] or json.loads(row["payload"]), expected, 0
        ), row
    assert seen_reasons == {None, "bad_json", "not_object"}


def test_non_vital_fields_preserve_values_of_any_type(spark):
    non_vital_fields = [
        name for name in READING_FIELDS if name not in brute_force.VITAL_RANGES
    ]
    values = [
        *SCALARS,
        *TEXTS,
        16.5,
        2**31,
        10**400,
        "40",
        [1.5, math.nan],
        {"a": None},
    ]
    payloads = [
        make_payload(**{name: value}) for name in non_vital_fields for value in values
    ]
    for input_payload, output_payload in zip(
        payloads, build_event_payloads(spark, payloads, []), strict=True
    ):
        assert is_approx_equal(
            json.loads(output_payload), json.loads(input_payload), 0
        ), output_payload


def test_decoding_handles_deep_nesting_and_lone_surrogates(spark):
    # Synthetic adversarial payloads: extreme nesting and a lone surrogate.
    payloads = [
        '{"a":' * 100_000,
        '{"a":' + "[" * 100_000 + "]" * 100_000 + "}",
        r'{"patient_id": "\ud800"}',
    ]
    decoded_df = decode_messages(
        frame(
            spark,
            [make_message(n, payload) for n, payload in enumerate(payloads)],
            MESSAGE,
        )
    )
    actual = sorted(
        map(tuple, decoded_df.select("record_id", "reason", "patient_id").collect())
    )
    assert actual == [(0, "bad_json", None), (1, "bad_json", None), (2, None, "?")]


def test_invalid_utf8_is_rejected_as_bad_json(spark):
    # Synthetic JSON object containing a byte that is never valid in UTF-8.
    invalid_payload = F.lit(b'{"a": "\xff"}').cast("string")
    messages_df = frame(spark, [make_message(1, None)], MESSAGE).withColumn(
        "payload", invalid_payload
    )
    assert decode_messages(messages_df).select("reason").first().reason == "bad_json"


def test_existing_processed_at_is_overwritten(spark):
    [payload] = build_event_payloads(
        spark, [make_payload(processed_at=1)], [stamp_processed_at]
    )
    assert (
        payload.count("processed_at") == 1 and json.loads(payload)["processed_at"] > 1
    )


def test_typed_columns_are_serialized_as_json_fields(spark):
    added_columns = {
        "text": F.lit('a"b'),
        "number": F.lit(1.5),
        "flag": F.lit(True),
        "instant": F.lit(timestamp_at(0.25)),
        "nested": F.struct(F.lit([1, 2]).alias("list")),
        "kept": F.lit(None).cast("int"),
    }
    [payload] = build_event_payloads(
        spark,
        [make_payload(kept=1, text=2)],
        [lambda df: df.withColumns(added_columns)],
    )
    assert json.loads(payload) == json.loads(make_payload()) | {
        "kept": 1,
        "text": 'a"b',
        "number": 1.5,
        "flag": True,
        "instant": "2025-03-20T23:59:54.250000Z",
        "nested": {"list": [1, 2]},
    }
