"""Specialist responses based on the forecast, the archive or a reviewer's comment. Uses the echo model by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators.inference import ModelLoader, load_echo_model
from selvedge.operators.trends import trend_documents
from selvedge.plans import advice, gold
from selvedge.queries import specialists
from selvedge.queries.approvals import CLEAN_COMMENT_SQL, DECISION_TRAIL_SQL
from selvedge.queries.inputs import read_requests, read_trends
from selvedge.queries.models import forecast_supply_risk
from selvedge.queries.requests import LATEST_REQUESTS_SQL
from selvedge.queries.supply import GOLD_GARMENTS_SQL
from selvedge.sources.files import read_table, spread
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize


def forecast_buyer_commentary(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = load_echo_model
) -> DataFrame:
    """Generate buyer commentary per collection from the registered model's forecast and current SKU stock."""
    requests = read_requests(spark, data_dir)
    collection_skus = read_table(spark, data_dir, "collection_skus")
    stock_positions = materialize(forecast_supply_risk(spark, data_dir))
    commentary = advice.generate_forecast_commentary(
        Lakehouse.temporary(spark),
        requests,
        collection_skus,
        stock_positions,
        load_model,
    )
    return commentary.drop("model_errors")


# Covers only the columns that do not depend on the demand model.
FORECAST_BUYER_COMMENTARY_SQL = f"""
SELECT collection_id, request_id, count(sku) AS skus, coalesce(sum(order_lines), 0)::BIGINT AS order_lines,
    sum(stock)::BIGINT AS stock
FROM ({LATEST_REQUESTS_SQL})
LEFT JOIN (SELECT DISTINCT collection_id, sku FROM collection_skus) USING (collection_id)
LEFT JOIN (SELECT sku, order_lines, stock FROM ({GOLD_GARMENTS_SQL})) USING (sku)
GROUP BY collection_id, request_id
"""


def modify_rework(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = load_echo_model
) -> DataFrame:
    """Generate the stage specialist's response to each modify decision from its comment and the as-of request."""
    lakehouse = Lakehouse.temporary(spark)
    gold.publish(
        lakehouse, "trend_documents", trend_documents(read_trends(spark, data_dir))
    )
    requests = read_requests(spark, data_dir)
    decisions = read_table(spark, data_dir, "decisions_raw")
    return advice.generate_requested_revisions(
        lakehouse, requests, decisions, load_model
    ).drop("model_errors")


# Covers the facts but not the model-generated text. The comment replaces persona as the history's last tie-breaker.
MODIFY_REWORK_SQL = f"""
WITH decisions_raw AS (SELECT * REPLACE (comment AS persona) FROM main.decisions_raw), modifications AS (
    SELECT collection_id, step, decision_id, decided_at, stage_before AS stage,
        CASE stage WHEN 'buyer_review' THEN 'buyer' WHEN 'sustainability_review' THEN 'sustainability'
                   WHEN 'marketing_review' THEN 'storytelling' ELSE 'trend' END AS specialist,
        {CLEAN_COMMENT_SQL} AS remark
    FROM ({DECISION_TRAIL_SQL}) WHERE decision_type = 'modify' AND stage_before <> 'export'
), submissions AS (
    SELECT collection_id, submitted_at AS decided_at, max(request_id) AS request_id
    FROM collection_requests GROUP BY ALL
), stated AS (
    SELECT 'trend' AS specialist, request_id, facts FROM ({specialists.TREND_PROMPTS_SQL})
    UNION ALL SELECT 'buyer', request_id, facts FROM ({specialists.BUYER_PROMPTS_SQL})
    UNION ALL SELECT 'sustainability', request_id, facts FROM ({specialists.SUSTAINABILITY_PROMPTS_SQL})
    UNION ALL SELECT 'storytelling', request_id, facts FROM ({specialists.STORY_PROMPTS_SQL})
)
SELECT collection_id, step, decision_id, decided_at, stage, specialist, request_id,
    facts || chr(10) || concat('Modification request: ', remark) AS facts
FROM modifications ASOF LEFT JOIN submissions USING (collection_id, decided_at)
LEFT JOIN stated USING (specialist, request_id)
"""


def sustainability_archive_review(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = load_echo_model
) -> DataFrame:
    """Assess each request's sustainability from its material classes and the archive documents retrieved for it."""
    requests = spread(read_requests(spark, data_dir))
    changes = read_table(spark, data_dir, "document_changes")
    return advice.assess_sustainability(
        Lakehouse.temporary(spark), requests, changes, load_model
    ).drop("model_errors")
