"""Streaming jobs for collection requests and review decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr

from selvedge.functions.dates import utc_week
from selvedge.operators.approvals import (
    DECISION_ORDER,
    MILESTONES_TYPE,
    state_from_milestones,
    weekly_milestones,
)
from selvedge.operators.requests import triage_requests
from selvedge.operators.skew import lookup_join
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.streaming.job import (
    BATCH_ID,
    StreamJob,
    append_batch_idempotently,
    read_journal_since,
)


class RequestChecks(StreamJob):
    """Validates each request as it arrives and flags those that need more detail."""

    name = "request_checks"
    source = "collection_requests"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._checked = lakehouse.table("gold", "request_checks_live")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return triage_requests(stream_df)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(self._checked, batch_df, batch_id)

    def current(self) -> DataFrame:
        return self._checked.read().drop(BATCH_ID)


class ApprovalStages(StreamJob):
    """Maintains each collection's approval stage and corrects it when decisions arrive out of order.

    A late escalation can undo any approval, so decisions are retained indefinitely in a narrow journal table,
    where a collection's history does not have to fit in one state value. Each collection's row records its stage
    at the end of each week. A batch replays the affected collections from the week of their earliest new
    decision, so its cost depends on how late the decisions are, not on the length of the history.
    """

    name = "approval_stages"
    source = "decisions_raw"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._journal = lakehouse.table("silver", "decision_journal")
        self._stages = KeyedTable(
            lakehouse, "gold", "approval_state_live", ["collection_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "collection_id", *DECISION_ORDER, utc_week("decided_at").alias("week")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        journal_df = append_batch_idempotently(
            self._journal, batch_df, batch_id, cluster_by=["week", "collection_id"]
        ).read()
        affected_df = self.set_aside(
            "reopened", self._reopened_by(journal_df.filter(col(BATCH_ID) == batch_id))
        )
        replay_df = self.set_aside(
            "unsettled", self._unsettled(journal_df, affected_df)
        )
        milestones_df = weekly_milestones(replay_df).join(affected_df, "collection_id")
        full_history_df = milestones_df.select(
            "collection_id", concat("settled", "weeks").alias("weeks")
        )
        self._stages.upsert(state_from_milestones(full_history_df))

    def current(self) -> DataFrame:
        return self._stages.read().drop("weeks")

    def _reopened_by(self, new_decisions_df: DataFrame) -> DataFrame:
        """Return each affected collection's first week to replay (``since``) and earlier milestones (``settled``)."""
        existing_df = self._stages.read_or_empty(
            f"collection_id string, weeks {MILESTONES_TYPE}", keys=new_decisions_df
        )
        return (
            new_decisions_df.groupBy("collection_id")
            .agg(F.min("week").alias("since"))
            .join(existing_df, "collection_id", "left")
            .withColumn(
                "settled",
                expr(
                    "filter(nvl(weeks, array()), milestone -> milestone.week < since)"
                ),
            )
            .drop("weeks")
        )

    @staticmethod
    def _unsettled(journal_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Return the decisions to replay, each with its collection's last stage before the replay starts."""
        # Filter on the week: file statistics are available for dates, but not for timestamps.
        recent_df = read_journal_since(
            journal_df, affected_df.select("collection_id", "since"), "week"
        )
        initial_state_df = affected_df.selectExpr(
            "collection_id", "since", "try_element_at(settled.stage, -1) AS from_stage"
        )
        return lookup_join(recent_df, initial_state_df, ["collection_id"]).filter(
            "week >= since"
        )
