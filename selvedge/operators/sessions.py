"""Derive artifact metadata and conversation turns for chat sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    try_validate_utf8,
    when,
)

from selvedge.operators.latest import latest_per_key
from selvedge.operators.skew import SkewAwareWindow, running_sum
from selvedge.sources.scratch import materialize

DEFAULT_CONTENT_TYPE = "application/octet-stream"
FILE_KEY = ["session_id", "filename"]


def describe_artifacts(artifacts: DataFrame) -> DataFrame:
    """Return the ``kind`` (markdown, text or binary), decoded text and size of each artifact that has a filename."""
    content_type = coalesce("content_type", lit(DEFAULT_CONTENT_TYPE))
    is_text_type = content_type.startswith("text/") | content_type.contains("json")
    text = when(is_text_type, try_validate_utf8(col("content").cast("string")))
    is_markdown = content_type.contains("markdown") | col("filename").endswith(".md")
    kind = when(text.isNull(), "binary").when(is_markdown, "markdown").otherwise("text")
    return _filter_named_artifacts(artifacts).select(
        *FILE_KEY,
        "version",
        content_type.alias("content_type"),
        kind.alias("kind"),
        text.alias("text_content"),
        length("content").cast("long").alias("size_bytes"),
    )


def find_unseen_artifacts(artifacts: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return the latest version of each file whose session and filename are not in ``seen_files``.

    File content is dropped before the shuffle.
    """
    versions = describe_artifacts(artifacts).select(
        *FILE_KEY, "version", "content_type", "size_bytes", "kind"
    )
    return latest_per_key(versions, FILE_KEY, ["version"]).join(
        seen_files.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )


def build_session_turns(task_outcomes: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return each session's tasks as numbered turns, with a count of the files first saved during each turn.

    Turns and files are unioned and ordered by time, and each file is assigned to the latest preceding turn.
    This avoids a many-to-many join of a session's turns and files.
    """
    turns = task_outcomes.filter("context_id IS NOT NULL").selectExpr(
        "context_id AS session_id",
        "started_at AS moment",
        "false AS is_file",
        "task_id",
        "answer",
    )
    files = (
        _filter_named_artifacts(artifacts)
        .groupBy(*FILE_KEY)
        .agg(F.min("saved_at").alias("moment"))
        .selectExpr("session_id", "moment", "true AS is_file")
    )
    events = materialize(turns.unionByName(files, allowMissingColumns=True))
    numbered = (
        SkewAwareWindow.of(events, ["session_id"], ["moment", "is_file", "task_id"])
        .before_each_row(turns=running_sum(~col("is_file")))
        .rows()
        .withColumn("turn_no", expr("IF(is_file, turns, turns + 1)"))
    )
    return (
        numbered.filter("turn_no > 0")
        .groupBy("session_id", "turn_no")
        .agg(
            F.max("task_id").alias("task_id"),
            F.min("moment").alias("started_at"),
            F.max("answer").alias("answer"),
            count_if("is_file").alias("new_files"),
        )
    )


def _filter_named_artifacts(artifacts: DataFrame) -> DataFrame:
    return artifacts.filter("filename <> ''")
