"""Test queries on small synthetic datasets against hand-calculated expected results."""

from datetime import date

import pytest

from selvedge.operators.inference import UNAVAILABLE_MESSAGE
from selvedge.operators.prompts import BUYER_SPECIALIST, SPECIALISTS
from selvedge.operators.skew import HOT_KEY_ROWS
from selvedge.plans import advice
from selvedge.queries import get_query_catalogue
from selvedge.sources.files import table_path
from selvedge.sources.schemas import FEED_COLUMNS
from tests.chat_lines import (
    FINAL_RESPONSE_LINE,
    make_event_line_records,
    event,
    make_llm_response_event,
)
from tests.helpers import assert_same_rows, at, collect_sorted_rows, table

RUN_ID = "0A1b2c3d-0000-4000-8000-123456789abc"
INGESTION_METADATA = {"ingestion_run_id": RUN_ID, "ingested_at": at(0)}
REINGESTION_METADATA = {"ingestion_run_id": "second load", "ingested_at": at(24)}


def records(columns, *rows, **defaults):
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


TREND_SIGNALS = [
    *records(
        "signal_id source colour silhouette payload",
        ("1", "shop", "Ink", "Boxy", '{"region": "EU", "confidence": 0.5}'),
        ("2", "Shop", "Ink", "Boxy", '{"region": "EU", "confidence": 1}'),
        ("3", None, "Ink", None, '{"region": "EU", "confidence": "0"}'),
        ("4", "shop", "Ink", "Slim", '{"region": "EU"'),
        ("5", "shop", "Neon", "Slim", "{}"),
        season="Resort",
        **INGESTION_METADATA,
    ),
    *records(
        "signal_id season colour payload",
        ("5", "Resort", None, "{}"),
        ("6", "Pre-Fall", "Red", "7"),
        **REINGESTION_METADATA,
    ),
]
INVENTORY_COUNTS = [
    *records(
        "sku quantity_on_hand as_of_date payload",
        ("a", "9", "2026-01-01", '{"batch": "x"}'),
        ("b", "0", "2026-01-03", '{"batch": "x"}'),
        (None, "5", "soon", '{"batch": 1}'),
        ("c", "n/a", "2025-01-01", '{"batch": "x"}'),
        warehouse="north",
        **INGESTION_METADATA,
    ),
    *records(
        "sku quantity_on_hand as_of_date payload",
        ("a", "-2", "2026-01-02", '{"batch": "x"}'),
        warehouse="north",
        **REINGESTION_METADATA,
    ),
]
FEEDS = {
    "trend_signals_raw": TREND_SIGNALS,
    "inventory_raw": INVENTORY_COUNTS,
    "sales_history_raw": [],
    "climate_raw": records(
        "region season",
        ("EU", "Fall"),
        ("EU", "Fall"),
        ("EU", None),
        **INGESTION_METADATA,
    ),
    "social_listening_raw": records(
        "platform sentiment_score",
        ("x", "1"),
        ("y", "0"),
        ("z", "good"),
        **INGESTION_METADATA,
    ),
}
REQUESTS = records(
    "request_id collection_id submitted_at concept materials target_markets",
    (1, "c", at(0), "old coat", ["Nylon"], ["US"]),
    (
        2,
        "c",
        at(5),
        " coat",
        [" Wool ", "wool", None, "PVC", "", "kelp"],
        ["ES", "ES", None, "JP"],
    ),
    (3, "d", at(1), None, None, None),
    (4, None, at(2), "question", ["WOOL"], ["ES"]),
    brief="Red",
    forecast_summary="40 units",
    target_audience="cyclists",
)
TREND_FACTS = (
    "Brief: Red\nRelevant trend signals:\n"
    "Season: Pre-Fall. Colour: Red. Silhouette: unspecified. Observed in 1 signals."
)
DECISIONS = records(
    "collection_id decided_at decision_type comment",
    ("c", at(-1), "modify", "too early"),
    ("c", at(0), "modify", None),
    ("c", at(3), "approve", ""),
    ("c", at(5), "modify", "fewer\nunits"),
    ("c", at(9), "escalate", ""),
    ("d", at(2), "Modify", ""),
    decision_id="x",
)
COLLECTION_SKUS = records(
    "collection_id sku",
    ("c", "a"),
    ("c", "a"),
    ("d", "a"),
    ("c", "b"),
    ("e", "p"),
    (None, "q"),
    ("c", None),
)
TABLES = {
    **FEEDS,
    "collection_requests": REQUESTS,
    "decisions_raw": DECISIONS,
    "collection_skus": COLLECTION_SKUS,
    "task_event_lines": [
        *make_event_line_records(
            "answered",
            [event(make_llm_response_event("hello")), FINAL_RESPONSE_LINE, event()],
        )
        * 2,
        *make_event_line_records(
            "emptied",
            [
                event(make_llm_response_event("»")),
                ": ping",
                ": ping",
                FINAL_RESPONSE_LINE,
                event(),
            ],
        ),
        *make_event_line_records("stuck", [event()]),
    ],
    "document_changes": records(
        "document_id commit_version change_type document_text",
        ("gone", 1, "insert", "nylon"),
        ("gone", 2, "delete", None),
        ("memo", 1, "insert", "Nylon, nylon!"),
        ("note", 1, "insert", "linen"),
    ),
}
EXPECTED = {
    "audit_run_ids": [
        ("trend_signals_raw", RUN_ID, 5, at(0), True, 4),
        ("trend_signals_raw", "second load", 2, at(24), False, 2),
        ("inventory_raw", RUN_ID, 4, at(0), True, 4),
        ("inventory_raw", "second load", 1, at(24), False, 2),
        ("climate_raw", RUN_ID, 3, at(0), True, 4),
        ("social_listening_raw", RUN_ID, 3, at(0), True, 4),
    ],
    "silver_refresh": [
        ("trend_signals", 7, 1, 1, 5),
        ("inventory", 5, 1, 1, 3),
        ("sales_history", 0, 0, 0, 0),
        ("climate", 3, 0, 1, 2),
        ("social_listening", 3, 0, 1, 2),
    ],
    "rerun_audit": [(1, 2, 1, 4, 2, 2, 6), (2, 1, 1, 1, 2, 2, 6)],
    "top_trends_by_season": [
        ("Pre-Fall", 1, "Red", None, 1, 1.0),
        ("Resort", 1, "Ink", "Boxy", 2, 0.5),
        ("Resort", 2, "Ink", None, 1, 0.25),
        ("Resort", 3, "Ink", "Slim", 1, 0.25),
    ],
    "trend_confidence_by_region": [
        ("EU", "Resort", "Ink", 3, 2, 0.75),
        (None, "Resort", "Ink", 1, 1, None),
        (None, "Pre-Fall", "Red", 1, 0, None),
    ],
    "warehouse_stock_by_batch": [
        ("north", "x", 2, -2, 2, date(2026, 1, 2)),
        ("north", None, 1, 5, 0, None),
    ],
    "gold_materials": [
        ("nylon", "synthetic", 1, 1, 1, at(0)),
        ("wool", "natural", 3, 2, 1, at(2)),
        ("pvc", "synthetic", 1, 1, 1, at(5)),
        ("kelp", "unclassified", 1, 1, 1, at(5)),
    ],
    "market_material_exposure": [
        ("ES", 1, 1, 1, 2, 3, 1 / 6),
        ("JP", 1, 1, 1, 2, 3, 1 / 6),
        ("not specified", 1, 0, 0, 0, 0, None),
    ],
    "gold_garments": [
        (
            "a",
            0,
            0,
            None,
            None,
            None,
            -2,
            None,
            "unknown",
            2,
            "c",
            2,
            " coat",
            REQUESTS[1]["materials"],
        ),
        (
            "b",
            0,
            0,
            None,
            None,
            None,
            0,
            None,
            "unknown",
            1,
            "c",
            2,
            " coat",
            REQUESTS[1]["materials"],
        ),
        ("p", 0, 0, None, None, None, None, None, "unknown", 1, None, None, None, None),
        ("q", 0, 0, None, None, None, None, None, "unknown", 0, None, None, None, None),
    ],
    "approval_funnel": [
        ("awaiting_designer_submission", 2, 4, 1, 2, 0, 7200.0, 10800.0),
        ("buyer_review", 1, 2, 0, 1, 1, 10800.0, 14400.0),
    ],
    "task_stream_health": [(date(2026, 1, 1), 3, 5, 1, 1, 1, 10800.0, 14400.0)],
}
PROMPT_FACTS = {
    "trend_prompts": TREND_FACTS,
    "sustainability_prompts": "Concept:  coat\nMaterials:  Wool , wool, PVC, , kelp\nTarget markets: ES, ES, JP",
    "buyer_prompts": "Concept:  coat\nDemand forecast summary: 40 units\nInventory and supply summary: ",
    "story_prompts": "Concept:  coat\nTarget audience: cyclists",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        table(spark, name, *rows).coalesce(1).write.parquet(table_path(data_dir, name))
    return lambda name: get_query_catalogue()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(run, name):
    assert_same_rows(run(name).collect(), EXPECTED[name])


@pytest.mark.parametrize(("name", "specialist"), list(zip(PROMPT_FACTS, SPECIALISTS)))
def test_prompt_combines_facts_and_instruction(run, name, specialist):
    expected = PROMPT_FACTS[name], f"{PROMPT_FACTS[name]}\n{specialist.instruction}"
    assert collect_sorted_rows(
        run(name).filter("request_id = 2"), "facts", "prompt"
    ) == [expected]


def test_empty_feed_is_reported_with_ingestion_metadata(run):
    metadata = collect_sorted_rows(
        run("bronze_ingest"), "ingestion_run_id", "ingested_at"
    )
    assert metadata == [metadata[0]] * len(FEED_COLUMNS) and None not in metadata[0]


@pytest.mark.parametrize("hot_key_rows", [2, 1000])
def test_modification_is_routed_by_stage_with_request_as_of_decision_time(
    run, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS, hot_key_rows)
    rework_df = run("modify_rework")
    buyer_facts = PROMPT_FACTS["buyer_prompts"] + "\nModification request: fewer units"
    assert collect_sorted_rows(
        rework_df, "step", "specialist", "request_id", "facts"
    ) == [
        (1, "trend", None, None),
        (2, "trend", 1, TREND_FACTS + "\nModification request: "),
        (4, "buyer", 2, buyer_facts),
    ]
    text_by_step = dict(collect_sorted_rows(rework_df, "step", "revised_text"))
    assert (text_by_step[1], text_by_step[4]) == (
        None,
        f"{buyer_facts}\n{BUYER_SPECIALIST.instruction}",
    )


def test_assessment_quotes_current_archive_documents(run):
    nylon_row, _, no_materials_row, unmatched_row = sorted(
        run("sustainability_archive_review").collect()
    )
    assert (nylon_row.document_ids, nylon_row.scores) == (
        ["memo"],
        [1.0],
    ) and nylon_row.assessment.startswith(nylon_row.facts)
    assert nylon_row.facts.endswith(
        "materials: 1\nNatural materials: 0\nRelevant archive documents:\nNylon, nylon!"
    )
    no_materials_facts = "Concept: \nNo materials were provided.\nRelevant archive documents:\nNo documents retrieved."
    assert tuple(no_materials_row) == (3, [], [], no_materials_facts, None)
    assert (
        unmatched_row.document_ids == []
        and "No documents retrieved." in unmatched_row.assessment
    )


def test_forecast_commentary_sums_forecasts_and_records_model_errors(spark, lakehouse):
    def stub_model(prompt):
        return prompt if "coat" in prompt else 1 / 0

    position_rows = [("a", 3, 4, 7.3), ("b", 0, 2, None), ("unlinked", 1, 1, 1.0)]
    positions_df = spark.createDataFrame(
        position_rows, "sku string, order_lines long, stock long, forecast_units double"
    )
    requests_df, collection_skus_df = (
        table(spark, name, *TABLES[name])
        for name in ("collection_requests", "collection_skus")
    )
    unlinked_request_df = table(
        spark, "collection_requests", {"request_id": 9, "collection_id": "new"}
    )
    coat_row, failed_row, unlinked_row = sorted(
        advice.generate_forecast_commentary(
            lakehouse,
            requests_df.union(unlinked_request_df),
            collection_skus_df,
            positions_df,
            lambda: stub_model,
        ).collect()
    )
    expected_facts = (
        "Concept:  coat\nForecast demand: 7.0 units\nCommitted inventory: 6.0 units\n"
        "Demand-to-inventory ratio: 1.17\nRisk band: moderate supply risk"
    )
    expected_commentary = f"{expected_facts}\n{BUYER_SPECIALIST.instruction}"
    assert tuple(coat_row) == (
        "c",
        2,
        2,
        3,
        6,
        7,
        1.17,
        "moderate",
        expected_facts,
        expected_commentary,
        None,
    )
    assert (failed_row.ratio, failed_row.commentary) == (
        1.75,
        UNAVAILABLE_MESSAGE,
    ) and "ZeroDivisionError" in failed_row.model_errors
    assert tuple(unlinked_row) == (
        "new",
        9,
        0,
        0,
        None,
        None,
        None,
        "unknown",
        None,
        None,
        None,
    )
