"""Rerun a stage's specialist after a reviewer requests a modification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from selvedge.functions.text import labelled, lines
from selvedge.operators import prompts
from selvedge.operators.approvals import STAGES
from selvedge.operators.inference import ModelLoader, run_prompt_chain
from selvedge.operators.requests import SUBMISSION_ORDER
from selvedge.operators.skew import SkewAwareWindow, lookup_join, running_max

# (specialist name, prompt step, facts builder) for each stage, in ``STAGES`` order.
_STAGE_SPECIALISTS = (
    ("trend", prompts.TREND_SPECIALIST, prompts.trend_facts),
    ("buyer", prompts.BUYER_SPECIALIST, prompts.buyer_facts),
    ("sustainability", prompts.SUSTAINABILITY_SPECIALIST, prompts.sustainability_facts),
    ("storytelling", prompts.STORY_SPECIALIST, prompts.story_facts),
)


def with_effective_request(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``request_id`` of the collection's latest submission at or before ``decided_at``, or null if none.

    This as-of join uses a union and a window to avoid a many-to-many join of a collection's submissions and decisions.
    """
    submissions = requests.filter("collection_id IS NOT NULL").select(
        "collection_id",
        col("submitted_at").alias("decided_at"),
        struct(*SUBMISSION_ORDER).alias("submission"),
    )
    events = decisions.unionByName(submissions, allowMissingColumns=True)
    is_decision = col("submission").isNull()
    window = SkewAwareWindow.of(events, ["collection_id"], ["decided_at", is_decision])
    forward_filled = window.before_each_row(
        in_force=running_max(col("submission"))
    ).rows()
    return forward_filled.filter(is_decision).select(
        *decisions.columns, "in_force.request_id"
    )


def generate_revisions(
    modifications: DataFrame,
    requests: DataFrame,
    hits: DataFrame,
    load_model: ModelLoader,
) -> DataFrame:
    """Generate a revision for each ``modification_requests`` row, which must include its effective ``request_id``.

    The result has the stage's ``specialist``, the input ``facts`` including the reviewer's comment, the
    ``revised_text`` and any ``model_errors``. ``hits`` holds the trend documents retrieved for the requests.
    Decisions with no request have null ``facts`` and ``revised_text``.
    """
    names, specialists, fact_builders = zip(*_STAGE_SPECIALISTS)
    enriched_requests = prompts.with_signals(requests.drop("collection_id"), hits)
    joined = lookup_join(modifications, enriched_requests, ["request_id"], "left")
    facts = lines(
        _select_by_stage([builder() for builder in fact_builders]),
        labelled("Modification request", "comment"),
    )
    prompt_inputs = joined.select(
        *("collection_id", "step", "decision_id", "decided_at", "stage"),
        _select_by_stage(list(map(lit, names))).alias("specialist"),
        "request_id",
        when(col("request_id").isNotNull(), facts).alias("facts"),
    )
    facts_by_step = {
        step: when(col("specialist") == name, col("facts"))
        for name, step in zip(names, specialists)
    }
    revised_text = coalesce(*(step.output for step in specialists)).alias(
        "revised_text"
    )
    return run_prompt_chain(prompt_inputs, facts_by_step, load_model).select(
        *prompt_inputs.columns, revised_text, "model_errors"
    )


def _select_by_stage(stage_exprs: list[Column]) -> Column:
    return coalesce(
        *(when(col("stage") == stage, expr) for stage, expr in zip(STAGES, stage_exprs))
    )
