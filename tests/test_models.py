"""Tests for the train/test split and the demand, segmentation and pricing models on data with a known signal."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from selvedge.models import demand, pricing, segments
from selvedge.models.holdout import split_rows
from selvedge.models.registry import ModelRegistry
from selvedge.operators.supply import forecast_position
from selvedge.queries import models
from tests.helpers import get_physical_plan, collect_sorted_rows, table

SMALL_FOREST = demand.ForestSettings(n_estimators=10)


@pytest.fixture
def registry(lakehouse):
    return ModelRegistry(lakehouse)


@pytest.fixture
def sales(spark):
    """Return sales whose units depend on the market and rise in December. Some markets and dates are null."""
    return (
        spark.range(6000, numPartitions=4)
        .selectExpr(
            "id",
            "array('ES', 'JP', '', NULL)[int(id % 4)] AS market",
            "IF(id % 50 = 0, NULL, date_add(DATE'2025-07-01', int(id % 365))) AS sale_date",
        )
        .selectExpr(
            "string(id) AS order_id",
            "string(id % 7) AS sku",
            "market",
            "int(5 + 4 * (id % 4) + IF(month(sale_date) = 12, 9, 0) + pmod(hash(id), 3)) AS units_sold",
            "sale_date",
        )
    )


@pytest.fixture
def seasons(spark):
    return demand.season_strength(
        spark.sql("SELECT 'Fall/Winter' AS season, 40 AS signal_count")
    )


def test_split_holds_out_20_percent_despite_duplicate_rows(sales):
    df = sales.unionByName(
        sales.limit(3000).selectExpr("'US' AS market"), allowMissingColumns=True
    )
    assigned_rows = collect_sorted_rows(split_rows(df))
    assert [row[:-1] for row in assigned_rows] == collect_sorted_rows(df)
    assert (
        assigned_rows
        == collect_sorted_rows(split_rows(df.repartition(3)))
        != collect_sorted_rows(split_rows(df, seed=1))
    )
    holdout_counts = Counter(row[2] for row in assigned_rows if row[-1] == "test")
    for market, row_count in Counter(row[2] for row in assigned_rows).items():
        assert abs(holdout_counts[market] - row_count / 5) <= 2 * math.sqrt(row_count)


def test_logged_metrics_match_reloaded_model_on_holdout_set(sales, seasons, registry):
    assert demand.train(sales, seasons, registry, SMALL_FOREST) == 1
    run = demand.training_runs(registry).first()
    scored_pdf = demand.score_sales(
        sales, seasons, demand.load_latest(registry)
    ).toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    means_pdf = (
        train_pdf.groupby(["market", "sale_month"], dropna=False)
        .units_sold.mean()
        .rename("guess")
        .reset_index()
    )
    baseline = test_pdf.merge(means_pdf, how="left").guess.fillna(
        train_pdf.units_sold.mean()
    )

    def compute_r2(predictions):
        return 1 - np.mean(
            (test_pdf.units_sold.to_numpy() - predictions.to_numpy()) ** 2
        ) / test_pdf.units_sold.var(ddof=0)

    assert (run.total_rows, run.test_rows, len(scored_pdf)) == (
        6000,
        len(test_pdf),
        6000,
    )
    assert (run.r2_score, run.baseline_r2) == pytest.approx(
        (compute_r2(test_pdf.prediction), compute_r2(baseline))
    )
    assert run.r2_score > max(0.9, run.baseline_r2 - 0.05)


@pytest.mark.parametrize(
    ("markets", "level"),
    [
        (2, "IF((month(sale_date) BETWEEN 3 AND 8) = (market = 0), 20, 10)"),
        (400, "pmod(hash(market), 40)"),
    ],
    ids=["opposite seasons", "400 markets"],
)
def test_forest_is_within_tolerance_of_market_month_mean_baseline(
    spark, seasons, registry, markets, level
):
    orders_df = spark.range(60_000).selectExpr(
        "id",
        f"id % {markets} AS market",
        "date_add(DATE'2025-07-01', pmod(hash(id, 1), 365)) AS sale_date",
    )
    sales_df = orders_df.selectExpr(
        "string(market)", "sale_date", f"{level} + pmod(hash(id, 2), 10) AS units_sold"
    )
    demand.train(sales_df, seasons, registry, SMALL_FOREST)
    run = demand.training_runs(registry).first()
    assert run.baseline_r2 > 0.7 and run.r2_score >= run.baseline_r2 - 0.05
    assert 1 - run.r2_score <= 1.1 * (1 - run.baseline_r2)


def test_scoring_scans_sales_once_without_shuffling_them(sales, seasons, registry):
    demand.train(sales, seasons, registry, demand.ForestSettings(n_estimators=1))
    scored_df = demand.score_sales(sales, seasons, demand.load_latest(registry))
    plan = get_physical_plan(scored_df)
    assert (
        plan.count("Range (") == 1
        and "SortMergeJoin" not in plan
        and "hashpartitioning(order_id" not in plan
    )


def test_forest_fits_skewed_data_with_dominant_feature_group(sales, seasons, registry):
    duplicates_df = sales.limit(3000).selectExpr("'US' AS market", "500 AS units_sold")
    demand.train(
        sales.unionByName(duplicates_df, allowMissingColumns=True),
        seasons,
        registry,
        SMALL_FOREST,
    )
    assert demand.training_runs(registry).first().r2_score > 0.99


def test_forecast_uses_latest_model_version(spark, sales, seasons, registry):
    demand.train(sales, seasons, registry, SMALL_FOREST)
    constant_sales_df = sales.drop("units_sold").selectExpr("*", "3 AS units_sold")
    assert demand.train(constant_sales_df, seasons, registry, SMALL_FOREST) == 2
    scores = collect_sorted_rows(demand.training_runs(registry), "version", "r2_score")
    assert scores[0][0] == 1 and scores[1] == (2, None)

    orders = [("o", "a", "new market", 1, date(2030, 4, 1)), ("o", "a", None, 1, None)]
    unseen_df = spark.createDataFrame(orders, sales.schema.toNullable())
    forecast_df = demand.forecast(unseen_df, seasons, demand.load_latest(registry))
    assert collect_sorted_rows(forecast_df) == [
        ("a", None, 1, 1, 3.0),
        ("a", "Spring/Summer", 1, 1, 3.0),
    ]
    stock_df = spark.createDataFrame(
        [("a", 4), ("b", 1)], "sku string, quantity_on_hand int"
    )
    assert collect_sorted_rows(forecast_position(forecast_df, stock_df)) == [
        ("a", 2, 4, 6.0, 1.5, "moderate"),
        ("b", 0, 1, None, None, "unknown"),
    ]


def test_training_is_skipped_for_empty_input(sales, seasons, registry):
    empty_df = sales.limit(0)
    assert demand.train(empty_df, seasons, registry) is None
    assert demand.forecast(empty_df, seasons, demand.load_latest(registry)).isEmpty()
    profiles_df = segments.seasonal_profiles(empty_df)
    assert segments.with_segments(
        profiles_df, segments.train(profiles_df, registry)
    ).isEmpty()
    assert (
        pricing.train(empty_df.selectExpr("*", "9.5D AS unit_price"), registry) is None
    )
    assert registry.runs().isEmpty()


@pytest.mark.parametrize("distinct", [1, 3, 4, 300])
def test_segments_are_valid_kmeans_clusters(spark, registry, distinct):
    shares = np.random.default_rng(distinct).dirichlet([1] * 4, distinct)
    shares = np.concatenate([shares, shares[[0] * 150]])
    rows = [(str(sku), *row) for sku, row in enumerate(shares.tolist())]
    profiles_df = spark.createDataFrame(rows, ["sku", *segments.SHARES])
    result_pdf = segments.with_segments(
        profiles_df, segments.train(profiles_df, registry)
    ).toPandas()
    points = result_pdf[list(segments.SHARES)]
    centroids = points.groupby(result_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(min(4, distinct)))
    assert np.allclose(
        result_pdf.distance,
        squared_distances[np.arange(len(result_pdf)), result_pdf.segment],
    )
    assert np.mean(squared_distances.argmin(axis=1) == result_pdf.segment) >= 0.99
    model_path = registry.newest_path(segments.MODEL_NAME)
    if distinct == 1:
        assert model_path is None
    else:
        assert len(KMeansModel.load(model_path).clusterCenters()) == len(centroids)


def create_priced_sales_df(spark):
    """Create sales where SKU "a" sells 3600 / price units in ES and twice that in JP, with JP prices scaled by 100."""
    orders = [("a", "ES", price, 3600 // price) for price in (10, 20, 20, 45)]
    orders += [("a", "JP", 100 * price, 7200 // price) for price in (30, 60)]
    orders += [
        ("a", "ES", price, 5) for price in ("0", "-1", "NaN", "Infinity", "45,00", None)
    ]
    orders += [("a", "ES", 9, -1), ("a", None, 9, 1), (None, "ES", 9, 1)]
    orders += [
        ("one price", "ES", 0.1, 4),
        ("one price", "ES", "1e-1", 6),
        ("one price", "JP", 7, 1),
    ]
    orders += [("steady", "ES", 3, 7), ("steady", "ES", 4, 7), ("steady", "JP", 5, 9)]
    columns = ("sku", "market", "unit_price", "units_sold")
    return table(
        spark, "priced_sales_raw", *(dict(zip(columns, order)) for order in orders)
    )


def test_price_query_recovers_known_elasticity(spark, tmp_path):
    create_priced_sales_df(spark).write.parquet(
        str(tmp_path / "priced_sales_raw.parquet")
    )
    sku_results = sorted(
        map(tuple, models.price_sensitivity_model(spark, str(tmp_path)).collect())
    )
    assert sku_results == [
        ("a", 6, 2, -1.0, 1.0),
        ("one price", 3, 2, None, None),
        ("steady", 3, 2, 0.0, None),
    ]


def test_reloaded_price_model_predicts_units(spark, registry):
    assert [
        pricing.train(
            pricing.filter_valid_orders(create_priced_sales_df(spark)), registry
        )
        for _ in range(2)
    ] == [1, 2]
    offers = [("a", "JP", 900.0), ("a", "US", 9.0), ("one price", "JP", 70.0)]
    predictions_df = pricing.load_newest(registry).predict(
        spark.createDataFrame(offers, ["sku", "market", "unit_price"])
    )
    assert [row.predicted_units for row in sorted(predictions_df.collect())] == [
        pytest.approx(800),
        None,
        pytest.approx(1),
    ]
