"""Tests for the approval workflow against a sequential replay of the decisions."""

import itertools
import random

import pytest

from selvedge.operators import approvals, collections
from selvedge.operators.skew import HOT_KEY_ROWS
from tests.helpers import at, collect_sorted_rows, table


def decisions(spark, histories):
    records = [
        {
            "collection_id": collection_id,
            "decision_id": f"{step:04d}",
            "decision_type": decision_type,
            "decided_at": at(step // 2),
        }
        for collection_id, history in histories.items()
        for step, decision_type in enumerate(history)
    ]
    random.Random(0).shuffle(records)
    return table(spark, "decisions_raw", *records)


def replay_approval_stages(history):
    def apply_decision(stage, decision_type):
        return (
            stage
            if stage == 4
            else {"approve": stage + 1, "escalate": 0}.get(decision_type, stage)
        )

    return [
        approvals.STAGES[stage]
        for stage in itertools.accumulate(history, apply_decision, initial=0)
    ]


@pytest.mark.parametrize("hot_key_rows", [30, 100_000])
def test_approval_history_and_state_match_sequential_replay(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS, hot_key_rows)
    short_histories = itertools.product(["approve", "escalate", None], repeat=6)
    histories = {f"short {i}": history for i, history in enumerate(short_histories)}
    stalled_history = [
        "approve",
        "Approve",
        "approve",
        "modify",
        "approve",
        "",
        "escalate",
    ] * 40
    histories["never"] = [*stalled_history, "approve"]
    histories["slowly"] = (
        stalled_history + ["approve", *["modify"] * 90] * 4 + stalled_history
    )
    decisions_df = decisions(spark, histories)
    expected = [
        (collection_id, step, *transition)
        for collection_id, history in histories.items()
        for step, transition in enumerate(
            itertools.pairwise(replay_approval_stages(history)), 1
        )
    ]
    history_df = approvals.approval_history(decisions_df)
    assert collect_sorted_rows(
        history_df, "collection_id", "step", "stage_before", "stage_after"
    ) == sorted(expected)
    for state in approvals.approval_state(decisions_df).collect():
        stages = replay_approval_stages(histories[state.collection_id])
        exported_at = (
            at((stages.index("export") - 1) // 2) if "export" in stages else None
        )
        assert (state.stage, state.decision_count, state.exported_at) == (
            stages[-1],
            len(stages) - 1,
            exported_at,
        )


def test_persona_comparison_ignores_case_but_not_whitespace(spark):
    personas = ["Designer", " buyer", None, "marketing", "intern"]
    records = (
        {"persona": persona, "decided_at": at(hour)}
        for hour, persona in enumerate(personas)
    )
    decisions_df = table(
        spark,
        "decisions_raw",
        *records,
        collection_id="c",
        decision_id="d",
        decision_type="approve",
    )
    flagged_df = approvals.find_non_owner_approvals(decisions_df)
    assert collect_sorted_rows(flagged_df, "step", "expected_persona") == [
        (2, "buyer"),
        (3, "sustainability"),
    ]


def test_signed_off_collections_use_latest_request_as_of_sign_off(spark):
    states_df = approvals.approval_state(
        decisions(spark, dict.fromkeys(["timely", "late", "none"], ["approve"] * 4))
    )
    submissions = [
        ("timely", 0),
        ("timely", 1),
        ("timely", 1),
        ("timely", 2),
        ("late", 5),
        ("undecided", 0),
    ]
    records = (
        {
            "request_id": request_id,
            "collection_id": collection_id,
            "submitted_at": at(hour),
        }
        for request_id, (collection_id, hour) in enumerate(submissions)
    )
    requests_df = table(spark, "collection_requests", *records, materials=["nylon"])
    signed_off_df = collections.signed_off_collections(requests_df, states_df)
    assert collect_sorted_rows(
        signed_off_df,
        "collection_id",
        "request_id",
        "synthetic_count",
        "risk_band",
        "later_requests",
    ) == [
        ("late", None, None, None, 1),
        ("none", None, None, None, 0),
        ("timely", 2, 1, "unknown", 1),
    ]
    profiles_df = collections.collection_profiles(requests_df, states_df)
    assert collect_sorted_rows(
        profiles_df,
        "collection_id",
        "request_id",
        "request_count",
        "decision_count",
        "stage",
    ) == [
        ("late", 4, 1, 4, "export"),
        ("none", None, 0, 4, "export"),
        ("timely", 3, 4, 4, "export"),
        ("undecided", 5, 1, 0, "awaiting_designer_submission"),
    ]
