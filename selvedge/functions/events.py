"""Extract fields from nested chat event JSON. Missing keys and type mismatches return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    get,
    transform,
)

from selvedge.functions.payloads import json_fields, json_string
from selvedge.functions.text import empty_to_null, remove_directives

_RESPONSE_SCHEMA = "struct<content: struct<parts: array<struct<text: variant>>>>"
_PART_SCHEMA = f"struct<kind: string, data: struct<type: string, status_text: variant, data: {_RESPONSE_SCHEMA}>>"
_EVENT_FIELDS = f"result: struct<contextId: variant, status: struct<message: struct<parts: array<{_PART_SCHEMA}>>>>"


def parse_event(text: Column | str) -> Column:
    """Parse an event into the struct used by the other functions in this module. Invalid JSON returns null."""
    return json_fields(text, _EVENT_FIELDS)


def context_id(event: Column) -> Column:
    """Return the event's chat session ID."""
    return empty_to_null(json_string(event["result"]["contextId"]))


def progress_text(event: Column) -> Column:
    """Return the text of the event's first progress update, without falling back to later updates."""
    texts = transform(
        _extract_data_parts(event, "agent_progress_update")["status_text"], json_string
    )
    return empty_to_null(get(texts, 0))


def model_text(event: Column) -> Column:
    """Return the first non-empty visible text among the event's model responses."""
    texts = transform(
        _extract_data_parts(event, "llm_response")["data"], _extract_visible_text
    )
    return get(array_remove(array_compact(texts), ""), 0)


def _extract_data_parts(event: Column, data_type: str) -> Column:
    """Return the ``data`` field of each data part of the given type, preserving order."""
    parts = event["result"]["status"]["message"]["parts"]
    return F.filter(
        parts,
        lambda part: (part["kind"] == "data") & (part["data"]["type"] == data_type),
    )["data"]


def _extract_visible_text(response: Column) -> Column:
    chunks = transform(
        response["content"]["parts"]["text"],
        lambda text: remove_directives(json_string(text)),
    )
    return array_join(array_remove(chunks, ""), "\n\n")
