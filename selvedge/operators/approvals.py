"""Approval workflow state, derived from the decision log.

A collection passes through four stages. ``approve`` advances it one stage, ``escalate`` resets it to the first,
other decisions leave it unchanged, and ``export`` is terminal. Its stage is therefore the length of its approval
streak since the last escalation, unless an earlier streak already reached export.
Streaks are computed from running sums and maxima, which avoids collecting a full history in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from selvedge.functions.dates import seconds_between, utc_week
from selvedge.functions.text import clean_comment
from selvedge.operators.ranking import exact_median
from selvedge.operators.skew import SkewAwareWindow, running_max, running_sum
from selvedge.sources.scratch import materialize

# Stages in workflow order, mapped to the persona expected to approve each one.
STAGE_OWNERS = {
    "awaiting_designer_submission": "designer",
    "buyer_review": "buyer",
    "sustainability_review": "sustainability",
    "marketing_review": "marketing",
}
EXPORT = "export"
STAGES = (*STAGE_OWNERS, EXPORT)
# Decisions are applied in this order, regardless of arrival time.
DECISION_ORDER = ("decided_at", "decision_id", "decision_type")
MILESTONES_TYPE = "array<struct<week: date, stage: string, decisions: bigint, exported_at: timestamp>>"

_EXPORTED = STAGES.index(EXPORT)


def to_audit_log_entries(decisions: DataFrame) -> DataFrame:
    """Convert decisions to the audit log schema, without deduplicating."""
    comment = clean_comment("comment").alias("comment")
    return decisions.select(
        "decision_id",
        "collection_id",
        "persona",
        "decision_type",
        comment,
        "decided_at",
    )


def approval_history(decisions: DataFrame) -> DataFrame:
    """Return each decision with its step number, stage transition and time elapsed since the previous decision."""
    return _replay_decisions(decisions).select(
        "collection_id",
        "step",
        "decision_id",
        "decision_type",
        "decided_at",
        _lookup_by_stage(STAGES, "before").alias("stage_before"),
        _lookup_by_stage(STAGES, "after").alias("stage_after"),
        seconds_between("previous_at", "decided_at").alias("waited_seconds"),
    )


def approval_state(decisions: DataFrame) -> DataFrame:
    """Return each collection's stage after its latest decision, and its export timestamp."""
    return (
        _replay_decisions(decisions)
        .groupBy("collection_id")
        .agg(
            _last_stage(),
            count("*").alias("decision_count"),
            max_by("decision_type", "step").alias("last_decision_type"),
            F.max("decided_at").alias("last_decided_at"),
            _exported_at(),
        )
    )


def weekly_milestones(decisions: DataFrame) -> DataFrame:
    """Build a ``weeks`` array per collection, with the decision count and final stage of each week with decisions.

    The input may contain only the most recent part of a history. In that case, ``from_stage`` holds the
    collection's stage before those decisions; it is null for a complete history.
    """
    start = coalesce(array_position(lit(list(STAGES)), col("from_stage")) - 1, lit(0))
    weekly = (
        _replay_decisions(decisions, "from_stage", start=start)
        .groupBy("collection_id", utc_week("decided_at").alias("week"))
        .agg(_last_stage(), count("*").alias("decisions"), _exported_at())
    )
    milestone = struct("week", "stage", "decisions", "exported_at")
    return weekly.groupBy("collection_id").agg(
        sort_array(collect_list(milestone)).alias("weeks")
    )


def state_from_milestones(milestones: DataFrame) -> DataFrame:
    """Add ``stage``, ``decision_count`` and ``exported_at``, derived from a collection's full ``weeks`` array."""
    return milestones.withColumns(
        {
            "stage": element_at("weeks.stage", -1),
            "decision_count": expr(
                "aggregate(weeks.decisions, 0L, (total, decisions) -> total + decisions)"
            ),
            "exported_at": array_min("weeks.exported_at"),
        }
    )


def find_non_owner_approvals(decisions: DataFrame) -> DataFrame:
    """Return approvals given by someone other than the stage owner. The workflow still accepts them."""
    approvals = _replay_decisions(decisions, "persona").filter(
        _is_decision_type("approve") & (col("before") < _EXPORTED)
    )
    return approvals.select(
        "collection_id",
        "step",
        "decision_id",
        _lookup_by_stage(STAGES, "before").alias("stage"),
        _lookup_by_stage(tuple(STAGE_OWNERS.values()), "before").alias(
            "expected_persona"
        ),
        "persona",
        "decided_at",
    ).filter("lower(persona) IS DISTINCT FROM expected_persona")


def modification_requests(decisions: DataFrame) -> DataFrame:
    """Return ``modify`` decisions made before export, with their ``stage`` at the time and cleaned comment."""
    modifications = _replay_decisions(decisions, "comment").filter(
        _is_decision_type("modify") & (col("before") < _EXPORTED)
    )
    stage = _lookup_by_stage(STAGES, "before").alias("stage")
    comment = clean_comment("comment").alias("comment")
    return modifications.select(
        "collection_id", "step", "decision_id", "decided_at", stage, comment
    )


def approval_funnel(history: DataFrame) -> DataFrame:
    """Aggregate decision counts and wait times for each stage before export."""
    steps = materialize(
        history.selectExpr(
            "stage_before AS stage", "collection_id", "decision_type", "waited_seconds"
        ).filter(col("stage") != EXPORT)
    )
    counts = steps.groupBy("stage").agg(
        count_distinct("collection_id").alias("collections"),
        count("*").alias("decisions"),
        count_if(_is_decision_type("approve")).alias("approvals"),
        count_if(_is_decision_type("modify")).alias("modifications"),
        count_if(_is_decision_type("escalate")).alias("escalations"),
        F.max("waited_seconds").alias("longest"),
    )
    wait_cols = {
        "median_wait_seconds": col("median"),
        "max_wait_seconds": col("longest"),
    }
    funnel = counts.join(
        exact_median(steps, "stage", "waited_seconds"), "stage", "left"
    )
    return funnel.withColumns(wait_cols).drop("median", "longest")


def _replay_decisions(
    decisions: DataFrame, *extra_cols: str, start: Column | int = 0
) -> DataFrame:
    """Add each decision's ``step``, the previous decision's timestamp, and the stage indices ``before`` and ``after``.

    Columns in ``extra_cols`` are passed through and used as final tiebreakers.
    """
    order_cols = (*DECISION_ORDER, *extra_cols)
    streak_before = coalesce(expr("approvals - forfeited"), col("approvals") + start)
    streak_after = (
        when(_is_decision_type("escalate"), 0)
        .when(_is_decision_type("approve"), streak_before + 1)
        .otherwise(streak_before)
    )
    steps = (
        SkewAwareWindow.of(
            decisions.select("collection_id", *order_cols),
            ["collection_id"],
            order_cols,
        )
        .before_each_row(
            earlier=running_sum(lit(1)),
            approvals=running_sum(_is_decision_type("approve")),
            previous_at=running_max(col("decided_at")),
        )
        .before_each_row(
            forfeited=running_max(when(_is_decision_type("escalate"), col("approvals")))
        )
        .before_each_row(best_streak=running_max(streak_after))
        .rows()
    )
    when_exported = when(greatest("best_streak", lit(start)) >= _EXPORTED, _EXPORTED)
    return steps.withColumns(
        {
            "step": col("earlier") + 1,
            "before": when_exported.otherwise(streak_before).cast("int"),
            "after": when_exported.otherwise(streak_after).cast("int"),
        }
    )


def _last_stage() -> Column:
    return _lookup_by_stage(STAGES, max_by("after", "step")).alias("stage")


def _exported_at() -> Column:
    return F.min(when(col("after") == _EXPORTED, col("decided_at"))).alias(
        "exported_at"
    )


def _is_decision_type(decision_type: str) -> Column:
    return col("decision_type") == decision_type


def _lookup_by_stage(names: tuple[str, ...], stage_index: Column | str) -> Column:
    return get(lit(list(names)), stage_index)
