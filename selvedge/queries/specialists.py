"""Fact sheet, prompt and inference queries for the four specialists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators import prompts
from selvedge.operators.inference import (
    ModelLoader,
    PromptStep,
    run_inference,
    load_echo_model,
    load_placeholder_writer,
)
from selvedge.operators.materials import with_material_mix
from selvedge.operators.requests import get_latest_requests, with_supply_risk
from selvedge.operators.specialists import run_specialists, with_merged_reply
from selvedge.queries.inputs import read_requests
from selvedge.queries.requests import (
    BRIEF_CHECK_SQL,
    LATEST_REQUESTS_SQL,
    MATERIAL_MIX_SQL,
    STORY_CHECK_SQL,
    SUPPLY_RISK_SQL,
)
from selvedge.queries.search import RETRIEVE_SIGNALS_SQL, retrieve_signals
from selvedge.sources.files import spread

_ANSWER_COLUMNS = tuple(specialist.output for specialist in prompts.SPECIALISTS)


def _with_prompt(specialist: PromptStep, facts_sql: str) -> str:
    return f"SELECT *, facts || chr(10) || '{specialist.instruction}' AS prompt FROM ({facts_sql})"


def material_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's material classification as context for the sustainability assessment."""
    material_mix = with_material_mix(read_requests(spark, data_dir))
    return material_mix.select(
        "request_id", prompts.format_material_facts().alias("sheet")
    )


MATERIAL_FACT_SHEETS_SQL = f"""
SELECT request_id, concat_ws(chr(10), concat('Concept: ', concept), CASE status
    WHEN 'no_materials' THEN 'No materials were provided.'
    ELSE concat_ws(chr(10),
        'Target markets: '
            || if(list_count(target_markets) > 0, array_to_string(target_markets, ', '), 'not specified'),
        'Material classification:',
        array_to_string([
            '  ' || line || if(line LIKE '%: unclassified', ', not in the reference list', '')
            FOR line IN labelled], chr(10)),
        'Synthetic materials: ' || synthetic_count,
        'Natural materials: ' || natural_count) END) AS sheet
FROM collection_requests JOIN ({MATERIAL_MIX_SQL}) USING (request_id)
"""


def supply_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's demand, stock, ratio and risk band as context for the buyer commentary."""
    supply_risk = with_supply_risk(read_requests(spark, data_dir))
    return supply_risk.select(
        "request_id", prompts.format_supply_facts().alias("sheet")
    )


SUPPLY_FACT_SHEETS_SQL = f"""
SELECT request_id, concat_ws(chr(10), concat('Concept: ', concept), CASE risk_band
    WHEN 'unknown' THEN concat_ws(chr(10), concat('Forecast summary: ', forecast_summary),
        concat('Inventory summary: ', inventory_summary), 'Ratio: could not be calculated')
    ELSE concat_ws(chr(10), 'Forecast demand: ' || demand || ' units',
        'Committed inventory: ' || inventory || ' units', 'Demand-to-inventory ratio: ' || ratio,
        'Risk band: ' || risk_band || ' supply risk') END) AS sheet
FROM collection_requests JOIN ({SUPPLY_RISK_SQL}) USING (request_id)
"""


def trend_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend specialist's prompt for each brief, using its retrieved trend documents as context."""
    enriched_requests = prompts.with_signals(
        read_requests(spark, data_dir), retrieve_signals(spark, data_dir)
    )
    return prompts.build_prompts(
        enriched_requests, prompts.trend_facts(), prompts.TREND_SPECIALIST, "hit_count"
    )


TREND_PROMPTS_SQL = _with_prompt(
    prompts.TREND_SPECIALIST,
    f"""
    SELECT request_id, count(rank)::INTEGER AS hit_count,
        concat_ws(chr(10), concat('Brief: ', brief), 'Relevant trend signals:',
            coalesce(string_agg(document_text, chr(10) ORDER BY rank), 'No prior signals retrieved.')) AS facts
    FROM collection_requests LEFT JOIN ({RETRIEVE_SIGNALS_SQL}) USING (request_id) GROUP BY request_id, brief
    """,
)


def sustainability_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sustainability specialist's prompt from each request's concept, materials and markets."""
    requests = read_requests(spark, data_dir)
    return prompts.build_prompts(
        requests, prompts.sustainability_facts(), prompts.SUSTAINABILITY_SPECIALIST
    )


SUSTAINABILITY_PROMPTS_SQL = _with_prompt(
    prompts.SUSTAINABILITY_SPECIALIST,
    """
    SELECT request_id, concat('Concept: ', concept, chr(10), 'Materials: ', array_to_string(materials, ', '),
        chr(10), 'Target markets: ', array_to_string(target_markets, ', ')) AS facts
    FROM collection_requests
    """,
)


def buyer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer specialist's prompt from each request's concept, forecast and inventory summary."""
    return prompts.build_prompts(
        read_requests(spark, data_dir), prompts.buyer_facts(), prompts.BUYER_SPECIALIST
    )


BUYER_PROMPTS_SQL = _with_prompt(
    prompts.BUYER_SPECIALIST,
    """
    SELECT request_id, concat('Concept: ', concept, chr(10), 'Demand forecast summary: ', forecast_summary,
        chr(10), 'Inventory and supply summary: ', inventory_summary) AS facts
    FROM collection_requests
    """,
)


def story_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the storytelling specialist's prompt from each request's concept and target audience."""
    return prompts.build_prompts(
        read_requests(spark, data_dir), prompts.story_facts(), prompts.STORY_SPECIALIST
    )


STORY_PROMPTS_SQL = _with_prompt(
    prompts.STORY_SPECIALIST,
    """
    SELECT request_id, concat('Concept: ', concept, chr(10), 'Target audience: ', target_audience) AS facts
    FROM collection_requests
    """,
)


def batch_infer(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = load_echo_model
) -> DataFrame:
    """Run batch inference on all briefs and report errors per row. The default model echoes its input."""
    briefs = read_requests(spark, data_dir).select("request_id", "brief")
    return run_inference(briefs, "brief", load_model).drop("brief")


BATCH_INFER_SQL = """
SELECT request_id, nullif(brief, '') AS output, output IS NULL AS failed,
    if(failed, 'ValueError(''there is no text to echo'')', NULL) AS error
FROM collection_requests
"""


def collection_review(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader = load_placeholder_writer,
) -> DataFrame:
    """Return the check results and all four specialists' answers for each collection's latest request."""
    return run_specialists(
        get_latest_requests(read_requests(spark, data_dir)), load_model
    ).select(
        "collection_id",
        "request_id",
        "brief_status",
        "material_status",
        "synthetic_count",
        "natural_count",
        "ratio",
        "risk_band",
        "story_status",
        *_ANSWER_COLUMNS,
    )


# Covers only the check results, since the generated text depends on the model.
COLLECTION_REVIEW_SQL = f"""
SELECT collection_id, request_id, b.status AS brief_status, m.status AS material_status, synthetic_count,
    natural_count, ratio, risk_band, s.status AS story_status
FROM ({LATEST_REQUESTS_SQL})
JOIN ({BRIEF_CHECK_SQL}) b USING (request_id) JOIN ({MATERIAL_MIX_SQL}) m USING (request_id)
JOIN ({SUPPLY_RISK_SQL}) USING (request_id) JOIN ({STORY_CHECK_SQL}) s USING (request_id)
"""


def specialist_answers(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader = load_placeholder_writer,
) -> DataFrame:
    """Run all four specialists on each request with retrieved trend context and merge the answers into one reply."""
    answers = run_specialists(
        spread(read_requests(spark, data_dir)),
        load_model,
        retrieve_signals(spark, data_dir),
    )
    return with_merged_reply(answers).select(
        "request_id", "collection_id", *_ANSWER_COLUMNS, "reply", "model_errors"
    )
