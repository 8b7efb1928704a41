"""Queries for the approval workflow and its collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from selvedge.functions.text import clean_comment
from selvedge.operators import approvals, collections
from selvedge.plans.entities import publish_collections
from selvedge.queries.inputs import read_requests
from selvedge.queries.requests import (
    LATEST_REQUESTS_SQL,
    MATERIAL_MIX_SQL,
    SUPPLY_RISK_SQL,
)
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decisions_raw")


def sanitize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each decision's comment as the audit log would, and flag comments that changed."""
    cleaned = clean_comment("comment")
    is_altered = ~cleaned.eqNullSafe(col("comment"))
    return _read_decisions(spark, data_dir).select(
        "decision_id", cleaned.alias("clean_comment"), is_altered.alias("altered")
    )


CLEAN_COMMENT_SQL = (
    r"left(regexp_replace(replace(comment, chr(0), ''), '[\r\n]', ' ', 'g'), 2000)"
)
SANITIZE_COMMENTS_SQL = f"""
SELECT decision_id, {CLEAN_COMMENT_SQL} AS clean_comment, clean_comment IS DISTINCT FROM comment AS altered
FROM decisions_raw
"""


def approval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision log as stage transitions, with the wait time before each decision."""
    return approvals.approval_history(_read_decisions(spark, data_dir))


# Encodes each running history as a string of approvals (a) and escalations (e), then derives the stage from it.
DECISION_TRAIL_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY collection_id
        ORDER BY decided_at, decision_id, decision_type NULLS FIRST, persona NULLS FIRST) AS step
    FROM decisions_raw
), spelled AS (
    SELECT *,
        string_agg(CASE decision_type WHEN 'approve' THEN 'a' WHEN 'escalate' THEN 'e' ELSE '' END, '')
            OVER (PARTITION BY collection_id ORDER BY step) AS word,
        if(word LIKE '%aaaa%', 'export', {list(approvals.STAGES)}[1 + length(word) - length(rtrim(word, 'a'))])
            AS stage_after
    FROM numbered
)
SELECT * EXCLUDE (word), lag(stage_after, 1, 'awaiting_designer_submission') OVER trail AS stage_before,
    (epoch_us(decided_at) - epoch_us(lag(decided_at) OVER trail)) / 1e6 AS waited_seconds
FROM spelled WINDOW trail AS (PARTITION BY collection_id ORDER BY step)
"""
APPROVAL_HISTORY_SQL = f"""
SELECT collection_id, step, decision_id, decision_type, decided_at, stage_before, stage_after, waited_seconds
FROM ({DECISION_TRAIL_SQL})
"""


def approval_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decision log to get each collection's current approval stage."""
    return approvals.approval_state(_read_decisions(spark, data_dir)).drop(
        "last_decision_type"
    )


APPROVAL_STATE_SQL = f"""
SELECT collection_id, arg_max(stage_after, step) AS stage, count(*) AS decision_count,
    max(decided_at) AS last_decided_at, min(decided_at) FILTER (stage_after = 'export') AS exported_at
FROM ({DECISION_TRAIL_SQL}) GROUP BY collection_id
"""


def approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decisions, rework, escalations and wait time by stage to identify bottlenecks."""
    return approvals.approval_funnel(approval_history(spark, data_dir))


APPROVAL_FUNNEL_SQL = f"""
SELECT stage_before AS stage, count(DISTINCT collection_id) AS collections, count(*) AS decisions,
    count(*) FILTER (decision_type = 'approve') AS approvals,
    count(*) FILTER (decision_type = 'modify') AS modifications,
    count(*) FILTER (decision_type = 'escalate') AS escalations,
    median(waited_seconds) AS median_wait_seconds, max(waited_seconds) AS max_wait_seconds
FROM ({DECISION_TRAIL_SQL}) WHERE stage_before <> 'export' GROUP BY stage_before
"""


def approval_persona_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals given by someone other than the stage's owner."""
    return approvals.find_non_owner_approvals(_read_decisions(spark, data_dir))


APPROVAL_PERSONA_AUDIT_SQL = f"""
SELECT collection_id, step, decision_id, stage_before AS stage,
    regexp_extract(stage_before, 'designer|buyer|sustainability|marketing') AS expected_persona,
    persona, decided_at
FROM ({DECISION_TRAIL_SQL})
WHERE decision_type = 'approve' AND stage_before <> 'export' AND lower(persona) IS DISTINCT FROM expected_persona
"""


def gold_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collection entity table with the latest brief, concept, approval stage and decision."""
    return publish_collections(
        Lakehouse.temporary(spark),
        read_requests(spark, data_dir),
        _read_decisions(spark, data_dir),
    )


GOLD_COLLECTIONS_SQL = f"""
SELECT collection_id, request_id, brief, concept, coalesce(submissions, 0) AS request_count,
    coalesce(step, 0) AS decision_count, coalesce(stage_after, 'awaiting_designer_submission') AS stage,
    decision_type AS last_decision_type, decided_at AS last_decided_at
FROM ({LATEST_REQUESTS_SQL})
JOIN (SELECT collection_id, count(*) AS submissions FROM collection_requests GROUP BY ALL) USING (collection_id)
FULL JOIN (
    SELECT * FROM ({DECISION_TRAIL_SQL}) QUALIFY step = max(step) OVER (PARTITION BY collection_id)
) USING (collection_id)
"""


def exported_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully approved collections with the material mix and supply risk of the latest request as of sign-off."""
    return collections.signed_off_collections(
        read_requests(spark, data_dir), approval_state(spark, data_dir)
    )


EXPORTED_COLLECTIONS_SQL = f"""
WITH in_force AS (
    SELECT s.collection_id, exported_at,
        first(request_id ORDER BY submitted_at DESC, request_id DESC) FILTER (submitted_at <= exported_at)
            AS request_id,
        count(*) FILTER (submitted_at > exported_at) AS later_requests
    FROM ({APPROVAL_STATE_SQL}) s LEFT JOIN collection_requests USING (collection_id)
    WHERE stage = 'export' GROUP BY ALL
)
SELECT in_force.collection_id, exported_at, request_id, concept, synthetic_count, natural_count, risk_band,
    later_requests
FROM in_force LEFT JOIN collection_requests USING (request_id)
LEFT JOIN ({MATERIAL_MIX_SQL}) USING (request_id) LEFT JOIN ({SUPPLY_RISK_SQL}) USING (request_id)
"""
