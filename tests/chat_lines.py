"""Builders for captured chat lines. All events and chat texts in the tests are synthetic."""

import json

from tests.helpers import at

FINAL_RESPONSE_LINE = "event: final_response"


def event(*parts, session=None):
    return "data: " + json.dumps(
        {"result": {"status": {"message": {"parts": parts}}, "contextId": session}}
    )


def make_progress_event(text):
    return {
        "kind": "data",
        "data": {"type": "agent_progress_update", "status_text": text},
    }


def make_llm_response_event(*texts):
    chunks = [{"text": text} for text in texts]
    return {
        "kind": "data",
        "data": {"type": "llm_response", "data": {"content": {"parts": chunks}}},
    }


def make_event_line_records(task_id, lines):
    """Build ``task_event_lines`` records with non-consecutive line numbers and timestamps one hour apart."""
    return [
        {
            "task_id": task_id,
            "line_no": 10 * index,
            "line": line,
            "logged_at": at(index),
        }
        for index, line in enumerate(lines)
    ]
