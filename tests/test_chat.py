"""Tests for chat events, answers, artifacts and transcripts. All messages, malformed lines and files are synthetic."""

import json
import random

import pytest

from selvedge.operators import sessions, tasks
from selvedge.operators.skew import HOT_KEY_ROWS
from selvedge.plans.artifacts import deliver_new_artifacts
from tests.chat_lines import (
    FINAL_RESPONSE_LINE,
    make_event_line_records,
    event,
    make_progress_event,
    make_llm_response_event,
)
from tests.helpers import at, normalize_rows, collect_sorted_rows, table


def create_event_lines_df(spark, **lines_by_task):
    return table(
        spark,
        "task_event_lines",
        *(
            row
            for task_id, lines in lines_by_task.items()
            for row in make_event_line_records(task_id, lines)
        ),
    )


def files(spark, *records):
    defaults = {"session_id": "s", "version": 1, "content": b"", "saved_at": at(0)}
    return table(spark, "session_artifacts", *records, **defaults)


@pytest.mark.parametrize("hot_key_rows", [30, 100_000])
def test_event_framing_matches_reference_on_random_lines(spark, setting, hot_key_rows):
    setting(HOT_KEY_ROWS, hot_key_rows)
    event_names = {
        "": None,
        None: None,
        "event:a\t": "a",
        "event:": "",
        FINAL_RESPONSE_LINE: "final_response",
    }
    payloads = {"data: {}": "{}", "data:　[1] ": "[1]", "data:null": "null"}
    candidate_lines = [
        *event_names,
        *payloads,
        ": ping",
        " ",
        " data: {}",
        "Data: {}",
        "data:",
        'data: {"a":',
        "data: {} {}",
    ]
    rng = random.Random(3)
    lines_by_task = {f"t{i}": rng.choices(candidate_lines, k=12) for i in range(150)}
    lines_by_task["stuck"] = [
        "event:a\t",
        *["data: {}"] * 300,
        FINAL_RESPONSE_LINE,
        *[": ping"] * 200,
        *rng.choices(candidate_lines, k=200),
    ]

    def get_current_event_name(lines):
        return next(
            (event_names[line] for line in reversed(lines) if line in event_names), None
        )

    expected = []
    for task_id, lines in lines_by_task.items():
        event_rows = [
            (task_id, 10 * n, get_current_event_name(lines[:n]), payloads[line])
            for n, line in enumerate(lines)
            if line in payloads
        ]
        final_line_no = min(
            (row[1] for row in event_rows if row[2] == "final_response"),
            default=10 * len(lines),
        )
        expected += [row for row in event_rows if row[1] <= final_line_no]
    lines_df = create_event_lines_df(spark, **lines_by_task)
    assert collect_sorted_rows(
        tasks.extract_task_events(
            lines_df.unionByName(lines_df.filter("line_no % 30 = 0"))
        )
    ) == normalize_rows(expected)


def test_progress_text_uses_only_first_progress_part(spark):
    lines_df = create_event_lines_df(
        spark,
        first=[
            event(
                "noise",
                None,
                {**make_progress_event("file"), "kind": "file"},
                make_progress_event(" one "),
                make_progress_event("two"),
            )
        ],
        empty=[event(make_progress_event(""), make_progress_event("two"))],
        number=[event(make_progress_event(5))],
        shapes=[
            "data: 5",
            "data: []",
            'data: {"result": "x"}',
            'data: {"result": {"status": {"message": []}}}',
        ],
    )
    assert collect_sorted_rows(
        tasks.extract_events_with_field(lines_df, "progress_text")
    ) == [("first", 0, " one ")]


def test_model_text_uses_first_part_with_visible_text(spark):
    malformed_part = {"kind": "data", "data": {"type": "llm_response", "data": "text"}}
    mixed_part = make_llm_response_event("kept")
    mixed_part["data"]["data"]["content"]["parts"].insert(0, "no chunk")
    lines_df = create_event_lines_df(
        spark,
        later=[
            event(
                malformed_part,
                make_llm_response_event("«hidden»", " "),
                make_llm_response_event(" a«x\ny» ", 7, None, "«««x»»» hi"),
                make_llm_response_event("unused"),
            )
        ],
        mixed=[event(mixed_part)],
        quoted=[
            "data: "
            + json.dumps(
                {
                    "result": {
                        "status": {
                            "message": {
                                "parts": json.dumps([make_llm_response_event("a")])
                            }
                        }
                    }
                }
            )
        ],
    )
    assert collect_sorted_rows(
        tasks.extract_events_with_field(lines_df, "model_text")
    ) == [("later", 0, "a\n\n»» hi"), ("mixed", 0, "kept")]


def test_answer_is_last_response_up_to_first_valid_final_event(spark):
    lines_df = create_event_lines_df(
        spark,
        usual=[
            event(make_llm_response_event("a"), session="s1"),
            event(make_llm_response_event("b»"), session="s2"),
            FINAL_RESPONSE_LINE,
            event(make_llm_response_event(""), session=""),
        ],
        after=[
            FINAL_RESPONSE_LINE,
            "data: {",
            event(make_llm_response_event("in time"), session=7),
            event(make_llm_response_event("too late"), session="s"),
        ],
        strays=[event(make_llm_response_event("»»"))],
        silent=[": ping"],
    )
    outcomes_df = tasks.aggregate_task_outcomes(
        tasks.parse_lines(lines_df, "model_text", "context_id")
    )
    assert collect_sorted_rows(
        outcomes_df,
        "task_id",
        "context_id",
        "answer",
        "used_fallback",
        "final_line_no",
        "events",
    ) == [
        ("after", None, "in time", False, 20, 1),
        ("silent", None, tasks.FALLBACK_ANSWER, True, None, 0),
        ("strays", None, "", False, None, 1),
        ("usual", "s2", "b", False, 30, 3),
    ]


def test_classifies_artifact_kinds(spark):
    cases = {
        "bad.txt": ("text/plain", b"\xff", "binary", None),
        "surrogate.txt": ("text/plain", b"\xed\xa0\x80", "binary", None),
        "a.md": ("text/plain", b"\xef\xbb\xbf#", "markdown", "﻿#"),
        "untyped.md": (None, b"#", "binary", None),
        "upper.md": ("TEXT/PLAIN", b"#", "binary", None),
        "empty.MD": ("application/json", b"", "text", ""),
    }
    records = [
        {"filename": filename, "content_type": case[0], "content": case[1]}
        for filename, case in cases.items()
    ]
    artifacts_df = sessions.describe_artifacts(
        files(spark, *records, {"filename": ""}, {"filename": None})
    )
    assert {
        row.filename: (row.kind, row.text_content) for row in artifacts_df.collect()
    } == {filename: case[2:] for filename, case in cases.items()}


def test_artifact_is_delivered_once_per_session_regardless_of_later_versions(
    spark, lakehouse
):
    first_batch_df = files(spark, {"filename": "a"}, {"filename": "a", "version": 4})
    assert collect_sorted_rows(
        deliver_new_artifacts(lakehouse, first_batch_df), "filename", "version"
    ) == [("a", 4)]
    assert collect_sorted_rows(deliver_new_artifacts(lakehouse, first_batch_df)) == []
    second_batch_df = files(
        spark,
        {"filename": "a", "version": 5},
        {"filename": "A"},
        {"filename": "a", "session_id": "t"},
    )
    assert collect_sorted_rows(
        deliver_new_artifacts(lakehouse, second_batch_df), "session_id", "filename"
    ) == [("s", "A"), ("t", "a")]


@pytest.mark.parametrize("hot_key_rows", [3, 100_000])
def test_artifact_is_attributed_to_latest_turn_as_of_first_save(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS, hot_key_rows)
    outcomes_df = spark.createDataFrame(
        [
            ("s", "b", at(1), "B"),
            ("s", "a", at(1), "A"),
            ("s", "c", at(5), "C"),
            (None, "d", at(0), "D"),
        ],
        "context_id string, task_id string, started_at timestamp, answer string",
    )
    saves = [
        ("early", 0),
        ("early", 2),
        ("tie", 1),
        ("during", 4),
        ("last", 5),
        ("much later", 99),
        ("", 6),
    ]
    artifacts_df = files(
        spark,
        *({"filename": filename, "saved_at": at(hour)} for filename, hour in saves),
    )
    assert collect_sorted_rows(
        sessions.build_session_turns(outcomes_df, artifacts_df)
    ) == [
        ("s", 1, "a", at(1), "A", 0),
        ("s", 2, "b", at(1), "B", 2),
        ("s", 3, "c", at(5), "C", 2),
    ]
