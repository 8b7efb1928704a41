"""Tests for every catalogue query on the sample data, using reference SQL if available and invariants otherwise."""

import math
import uuid
from functools import partial

import pytest

from selvedge.models import demand
from selvedge.operators.inference import load_echo_model
from selvedge.operators.prompts import SPECIALISTS
from selvedge.operators.specialists import FOLLOW_UPS
from selvedge.queries import get_query_catalogue, models, social, specialists
from selvedge.queries.silver import (
    SILVER_SALES_HISTORY_SQL,
    SILVER_SOCIAL_LISTENING_SQL,
)
from selvedge.queries.supply import SUPPLY_POSITION_SQL
from tests.helpers import assert_matches_sql, connect_duckdb, get_reference_sql

QUERIES = get_query_catalogue()
# Columns the reference SQL cannot reproduce: run timestamps, run IDs and model output.
COLUMNS_OMITTED_FROM_SQL = {
    "bronze_ingest": ["ingestion_run_id", "ingested_at"],
    "gold_trend_documents": ["refreshed_at"],
    "gold_climate_profile": ["refreshed_at"],
    "gold_social_sentiment": ["refreshed_at"],
    "flow_trends_gold": ["last_refreshed_at"],
    "vector_index_build": ["embedding"],
    "collection_review": [
        "trend_proposal",
        "sustainability_assessment",
        "buyer_commentary",
        "narrative",
    ],
    "forecast_buyer_commentary": [
        "forecast_units",
        "ratio",
        "risk_band",
        "sheet",
        "commentary",
    ],
    "modify_rework": ["revised_text"],
}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir),
        get_reference_sql(query),
        data_dir,
        COLUMNS_OMITTED_FROM_SQL.get(name, ()),
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_ranked_sentiment_is_sorted_by_position(spark, data_dir):
    positions = [
        row.position for row in social.sentiment_ranked(spark, data_dir).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_replies_contain_grounded_answer_or_follow_up_for_each_specialist(
    spark, data_dir
):
    replies = specialists.specialist_answers(spark, data_dir, load_echo_model).collect()
    prompts = connect_duckdb(data_dir).sql(
        f"SELECT request_id, facts FROM ({specialists.TREND_PROMPTS_SQL})"
    )
    facts = dict(prompts.fetchall())
    assert sorted(row.request_id for row in replies) == sorted(facts)
    for row in replies:
        assert row.model_errors is None and (
            row.trend_proposal is None or facts[row.request_id] in row.trend_proposal
        )
        assert all(
            (row[step.output] or FOLLOW_UPS[step]) in row.reply for step in SPECIALISTS
        )


def test_train_test_split_preserves_all_sales(spark, data_dir):
    assert_matches_sql(
        models.train_test_split(spark, data_dir),
        SILVER_SALES_HISTORY_SQL,
        data_dir,
        ["split"],
    )


def test_default_forest_is_within_tolerance_of_baseline(spark, data_dir):
    (run,) = models.demand_model_train(spark, data_dir).collect()
    assert (run.model_name, run.version, run.n_estimators, run.max_depth) == (
        "demand_forecast_model",
        1,
        200,
        8,
    )
    assert uuid.UUID(run.run_name.removeprefix("demand-forecast-"))
    assert run.total_rows == len(connect_duckdb(data_dir).sql(SILVER_SALES_HISTORY_SQL))
    assert abs(run.test_rows - run.total_rows / 5) <= 2 * math.sqrt(run.total_rows)
    assert run.r2_score >= run.baseline_r2 - 0.05


def test_forecast_is_unbiased_and_within_tolerance_of_mean_baseline(spark, data_dir):
    forecast_pdf = models.demand_forecast(spark, data_dir).toPandas()
    baseline_units = (
        forecast_pdf.order_lines
        * forecast_pdf.actual_units.sum()
        / forecast_pdf.order_lines.sum()
    )
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.05
    )
    total_abs_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert (
        total_abs_error
        <= 1.05 * (baseline_units - forecast_pdf.actual_units).abs().sum()
    )


def test_every_sale_is_scored_and_every_sku_has_risk_band(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        demand,
        "train",
        partial(demand.train, settings=demand.ForestSettings(n_estimators=3)),
    )
    scores_df = models.demand_model_scores(spark, data_dir).where(
        "prediction IS NOT NULL"
    )
    sales_sql = f"SELECT order_id, sku, market, sale_date, units_sold FROM ({SILVER_SALES_HISTORY_SQL})"
    assert_matches_sql(scores_df, sales_sql, data_dir, ["split", "prediction"])

    select_exprs = ("sku", "stock", "risk_band = 'unknown' AS is_unknown")
    positions_sql = f"SELECT {', '.join(select_exprs)} FROM ({SUPPLY_POSITION_SQL})"
    assert_matches_sql(
        models.forecast_supply_risk(spark, data_dir).selectExpr(*select_exprs),
        positions_sql,
        data_dir,
    )


def test_every_sku_with_sales_is_assigned_a_segment(spark, data_dir):
    profiles_sql = f"""
    SELECT sku, sum(if(quarter(sale_date) = 4, units_sold, 0)) / sum(units_sold) AS q4_share
    FROM ({SILVER_SALES_HISTORY_SQL}) WHERE sku IS NOT NULL AND sale_date IS NOT NULL AND units_sold > 0 GROUP BY sku
    """
    segmented_df = models.sku_segments(spark, data_dir).where("segment BETWEEN 0 AND 3")
    assert_matches_sql(segmented_df.select("sku", "q4_share"), profiles_sql, data_dir)


def test_approximate_reach_has_exact_row_counts(spark, data_dir):
    counts_sql = f"SELECT platform, hashtag, count(*) AS post_rows FROM ({SILVER_SOCIAL_LISTENING_SQL}) GROUP BY ALL"
    approx_columns = ["distinct_posts", "p10", "p50", "p90"]
    assert_matches_sql(
        social.social_reach_approx(spark, data_dir),
        counts_sql,
        data_dir,
        approx_columns,
    )
