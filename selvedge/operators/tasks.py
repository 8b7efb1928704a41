"""Reconstruct chat tasks from the logged lines of their server-sent event (SSE) streams.

An ``event:`` line sets the name of subsequent events, an empty line resets it, and a ``data:`` line with
valid JSON is an event. A task ends at its first ``final_response``. Lines are parsed independently before
the shuffle, so only the requested fields are shuffled rather than the full JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    substr,
    when,
)

from selvedge.functions import events
from selvedge.functions.dates import seconds_between, utc_date
from selvedge.functions.payloads import is_json
from selvedge.functions.text import null_to_empty, remove_guillemets, strip
from selvedge.operators.skew import SkewAwareWindow, running_max, running_sum

FINAL_EVENT = "final_response"
# Message shown to users when a task produced no visible text.
FALLBACK_ANSWER = (
    "The orchestrator completed the task but returned no visible text. "
    "It may have produced an artifact instead; check below."
)
# Extractors for the fields of an event's JSON, keyed by field name.
EVENT_FIELDS = {
    "context_id": events.context_id,
    "progress_text": events.progress_text,
    "model_text": events.model_text,
}


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse each line into the requested ``EVENT_FIELDS``, or keep its JSON as ``data`` if none are given.

    ``sets_name`` flags lines that set or reset the event name, and ``is_event`` flags lines with valid JSON.
    """
    event_name = _extract_field_value("event")
    parsed_lines = lines.select(
        "task_id",
        "line_no",
        "logged_at",
        (event_name.isNotNull() | (null_to_empty("line") == "")).alias("sets_name"),
        event_name.alias("name"),
        _extract_field_value("data").alias("data"),
    )
    if not fields:
        return parsed_lines.withColumn("is_event", is_json("data"))
    event = col("event")
    return (
        parsed_lines.withColumn("event", events.parse_event("data"))
        .withColumns(
            {
                "is_event": event.isNotNull(),
                **{field: EVENT_FIELDS[field](event) for field in fields},
            }
        )
        .drop("data", "event")
    )


def extract_task_events(lines: DataFrame, *fields: str) -> DataFrame:
    """Return one row per event up to each task's final response, with its name and requested fields or JSON."""
    valid_events = _with_event_context(parse_lines(lines, *fields)).filter("counts")
    return valid_events.select(
        "task_id", "line_no", "event_name", *(fields or ["data"])
    )


def extract_events_with_field(lines: DataFrame, field: str) -> DataFrame:
    """Return the events where ``field`` is not null, along with its value."""
    return (
        extract_task_events(lines, field)
        .filter(col(field).isNotNull())
        .drop("event_name")
    )


def aggregate_task_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines into one row per task. Requires the ``model_text`` column.

    Each field keeps its last non-null value, so the answer is the last model turn; earlier turns are discarded.
    """
    is_valid_event = col("counts")
    is_final = expr(f"counts AND event_name = '{FINAL_EVENT}'")
    last_values = (
        max_by(
            field, when(is_valid_event & col(field).isNotNull(), col("line_no"))
        ).alias(field)
        for field in EVENT_FIELDS
        if field in parsed_lines.columns
    )
    tasks = (
        _with_event_context(parsed_lines)
        .groupBy("task_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            count_if(is_valid_event).alias("events"),
            F.min(when(is_final, col("line_no"))).alias("final_line_no"),
            F.min(when(is_final, col("logged_at"))).alias("finished_at"),
            *last_values,
        )
    )
    return tasks.withColumns(
        {
            "answer": coalesce(remove_guillemets("model_text"), lit(FALLBACK_ANSWER)),
            "used_fallback": col("model_text").isNull(),
            "finished": col("final_line_no").isNotNull(),
        }
    ).drop("model_text")


def compute_daily_health(outcomes: DataFrame) -> DataFrame:
    """Compute counts of unfinished and unanswered tasks, and durations of finished ones, per start date."""
    duration = seconds_between("started_at", "finished_at")
    return outcomes.groupBy(utc_date("started_at").alias("day")).agg(
        count("*").alias("tasks"),
        F.sum("events").alias("events"),
        count_if(~col("finished")).alias("unfinished_tasks"),
        count_if("used_fallback").alias("fallback_answers"),
        count_if(col("answer") == "").alias("empty_answers"),
        avg(duration).alias("avg_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def _extract_field_value(field: str) -> Column:
    prefix = f"{field}:"
    return when(
        col("line").startswith(prefix), strip(substr("line", lit(len(prefix) + 1)))
    )


def _with_event_context(parsed_lines: DataFrame) -> DataFrame:
    """Add the current ``event_name`` and a ``counts`` flag for each event's first occurrence up to the task's end."""
    name_update = when(col("sets_name"), struct("line_no", "name"))
    is_final = col("is_event") & (col("naming.name") == FINAL_EVENT)
    windowed_df = (
        SkewAwareWindow.of(parsed_lines, ["task_id"], ["line_no"])
        .before_each_row(
            previous_line=running_max(col("line_no")), naming=running_max(name_update)
        )
        .before_each_row(endings=running_sum(is_final))
        .rows()
    )
    is_valid_event = expr(
        "is_event AND endings = 0 AND previous_line IS DISTINCT FROM line_no"
    )
    return windowed_df.withColumns(
        {"event_name": col("naming.name"), "counts": is_valid_event}
    )
