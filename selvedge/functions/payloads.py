"""Strict JSON parsing.

Spark's JSON functions accept single quotes and ignore trailing content after the first value, so malformed
records can appear valid. To detect trailing content, a hash of the text is appended as a sentinel (``_seal``).
The parser returns the sentinel in the expected position only if the JSON value spans the entire input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_prepend,
    coalesce,
    concat,
    endswith,
    format_string,
    from_json,
    get,
    json_object_keys,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
    xxhash64,
)

from selvedge.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_problem",
}
# Matches a string (including the colon if it is a key), a brace, or any text between them.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|[^"{}]++'


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null."""
    sentinel = _seal(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def json_fields(text: Column | str, fields: str) -> Column:
    """Parse the given fields, such as ``"region: variant"``, into a struct. Invalid JSON returns null.

    Missing fields and type mismatches become null without affecting other fields. When the JSON type matters,
    declare the field as ``variant`` and read it with ``json_string`` or ``json_number``. If an object has
    duplicate keys, the last value is used.
    """
    sentinel = _seal(text)
    schema = f"struct<{fields}, _seal: string, _problem: string>"
    # Append the sentinel as the last field of the object.
    text_with_sentinel = concat(
        left(text, length(text) - 1), lit(',"_seal":"'), sentinel, lit('"}')
    )
    # The variant parser accepts any structure. It only runs on rows that the fast path cannot validate.
    variant = coalesce(
        try_parse_json(text), try_parse_json(_rename_duplicate_keys(text))
    )
    fallback = coalesce(variant.try_cast(schema), from_json(lit("{}"), schema))

    def validate_or_fall_back(parsed: Column) -> Column:
        is_valid = (
            endswith(text, lit("}"))
            & parsed["_problem"].isNull()
            & (parsed["_seal"] == sentinel)
        )
        return when(is_valid, parsed).when(is_json(text), fallback)

    return let(
        from_json(text_with_sentinel, schema, _STRICT_JSON_OPTIONS),
        validate_or_fall_back,
    )


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def string_field(text: Column | str, name: str) -> Column:
    """Return the top-level JSON field ``name`` if it is a string, otherwise null."""
    return let(json_fields(text, f"`{name}`: variant")[name], json_string)


def _rename_duplicate_keys(text: Column | str) -> Column:
    """Rename all but the last occurrence of each key in a JSON object, since the variant parser rejects duplicates.

    Expects valid JSON. Tokens are scanned in reverse, with a stack tracking the keys seen in each open object.
    """

    def process_token(state: Column, token: Column) -> Column:
        key_stack, suffix = state["keys"], state["rest"]
        current_keys = get(key_stack, 0)
        outer_keys = F.slice(key_stack, 2, size(key_stack))
        is_key = token.startswith('"') & token.endswith(":")
        key = get(json_object_keys(concat(lit("{"), token, lit("0}"))), 0)
        renamed_key = format_string('"_repeated_%d":', octet_length(suffix))
        updated_stack = (
            when(token == "}", array_prepend(key_stack, array().cast("array<string>")))
            .when(token == "{", outer_keys)
            .when(is_key, array_prepend(outer_keys, array_append(current_keys, key)))
            .otherwise(key_stack)
        )
        output_token = when(
            is_key & array_contains(current_keys, key), renamed_key
        ).otherwise(token)
        return struct(
            updated_stack.alias("keys"), concat(output_token, suffix).alias("rest")
        )

    tokens = reverse(regexp_extract_all(text, lit(_TOKEN), 0))
    initial_state = struct(
        array().cast("array<array<string>>").alias("keys"), lit("").alias("rest")
    )
    return aggregate(tokens, initial_state, process_token)["rest"]


def _seal(text: Column | str) -> Column:
    return xxhash64(text).cast("string")
