"""Build JSON from already serialised fragments, which ``to_json`` would double-encode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_json_string(text: Column | str) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_member(name: Column | str, value: Column) -> Column:
    """Format a ``"name":value`` member from a serialised JSON value. The name must not need escaping."""
    return F.concat(
        F.lit('"'),
        F.lit(name),
        F.lit('":'),
        F.coalesce(value.cast("string"), F.lit("null")),
    )


def strip_object_braces(json_object: Column) -> Column:
    """Strip the outer braces from a compact JSON object; null if the object is empty."""
    # Slice as binary to avoid the cost of counting characters.
    num_bytes = F.octet_length(json_object)
    return F.when(
        num_bytes > 2,
        json_object.cast("binary").substr(F.lit(2), num_bytes - 2).cast("string"),
    )


def build_json_object(*members: Column, **values: Column) -> Column:
    """Build a JSON object from members or member arrays (skipping nulls), followed by the named JSON values."""
    named_members = [json_member(name, value) for name, value in values.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *members, *named_members), F.lit("}"))
