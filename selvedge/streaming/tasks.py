"""Streaming job for chat task event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from selvedge.operators.skew import lookup_join
from selvedge.operators.tasks import FINAL_EVENT, parse_lines, aggregate_task_outcomes
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.streaming.job import (
    BATCH_ID,
    StreamJob,
    append_batch_idempotently,
    read_journal_since,
)

_ANSWER_COLUMNS = ("task_id", "final_line_no", "context_id", "answer", "used_fallback")
_PROGRESS_SCHEMA = (
    "task_id string, first_batch bigint, announced boolean, final_line_no bigint"
)


class TaskAnswers(StreamJob):
    """Publishes each task's answer when its final response arrives. Late lines can update or retract the answer.

    Each line's JSON is parsed once, on arrival, and the parsed fields are appended to a journal table. A batch
    replays the affected tasks, reading the journal only as far back as their first lines. A task is not replayed
    until it emits a final response event, so stuck tasks add no replay cost. Lines after its final line are ignored.
    """

    name = "task_answers"
    source = "task_event_lines"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._journal = lakehouse.table("chat", "line_journal")
        self._tasks = KeyedTable(lakehouse, "chat", "task_answers_live", ["task_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df, "context_id", "model_text")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Keep the original batch ID in its own column, because compaction rewrites the partition column.
        tagged_df = batch_df.withColumn("arrived_in", lit(batch_id).cast("long"))
        journal_df = append_batch_idempotently(
            self._journal, tagged_df, batch_id, cluster_by=["arrived_in", "task_id"]
        ).read()
        affected_df = self.set_aside(
            "affected", self._affected_by(journal_df.filter(col(BATCH_ID) == batch_id))
        )
        ready_tasks_df = affected_df.filter("announced")
        recent_df = read_journal_since(
            journal_df,
            ready_tasks_df.select("task_id", "first_batch"),
            BATCH_ID,
            "arrived_in",
        )
        outcomes_df = aggregate_task_outcomes(
            lookup_join(
                recent_df, ready_tasks_df.select("task_id"), ["task_id"], "left_semi"
            )
        )
        self._tasks.upsert(
            affected_df.join(outcomes_df.select(*_ANSWER_COLUMNS), "task_id", "left")
        )

    def current(self) -> DataFrame:
        return (
            self._tasks.read()
            .filter("final_line_no IS NOT NULL")
            .select(*_ANSWER_COLUMNS)
        )

    def _affected_by(self, new_lines_df: DataFrame) -> DataFrame:
        """Return each task that the new lines may change, its first batch, and whether it has emitted a final event."""
        existing_df = self._tasks.read_or_empty(_PROGRESS_SCHEMA, keys=new_lines_df)
        updates_df = new_lines_df.groupBy("task_id", BATCH_ID).agg(
            F.min("line_no").alias("first_new_line"),
            bool_or(col("name") == FINAL_EVENT).alias("announces"),
        )
        return (
            updates_df.join(existing_df, "task_id", "left")
            .filter("final_line_no IS NULL OR first_new_line < final_line_no")
            .select(
                "task_id",
                coalesce("first_batch", BATCH_ID).alias("first_batch"),
                expr("(announced OR announces) IS TRUE AS announced"),
            )
        )
