"""Demand forecasting with a random forest that predicts units per order.

The features have low cardinality, so orders group into a small number of cells (distinct feature combinations).
A regression tree needs only each cell's count and mean. Sales are therefore aggregated in one scan, the forest is
fitted to the weighted cells, and scoring is a join with the scored cells. Markets are target-encoded as their mean
training units, overall and per sale month, so any number of markets is supported.

Throughout this module, ``sales`` is the silver sales data and ``seasons`` is the result of ``season_strength``.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    month,
    struct,
    try_divide,
    weekday,
    when,
)

from selvedge.models.holdout import SEED, TEST_SHARE, split_in_scan
from selvedge.models.registry import ModelRegistry
from selvedge.sources.scratch import materialize

MODEL_NAME = "demand_forecast_model"
WARM_SEASON = "Spring/Summer"
COLD_SEASON = "Fall/Winter"
# The first and last month of the warm season.
WARM_MONTHS = (3, 8)
NUMERIC_FEATURES = ("sale_month", "sale_weekday", "season_signals")
FEATURES = ("market", *NUMERIC_FEATURES)
# Each task sends statistics for every active node of every tree, so it needs many cells to amortize that overhead.
_CELLS_PER_TASK = 1000
# Maximum share of orders represented by a single training point.
_MAX_POINT_SHARE = 0.002


@dataclass(frozen=True)
class ForestSettings:
    n_estimators: int = 200
    max_depth: int = 8
    seed: int = SEED
    test_share: float = TEST_SHARE
    # Minimum share of training orders per leaf. Prevents a bulk order from being isolated in its own leaf.
    min_leaf_share: float = 0.01


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class DemandModel:
    """A fitted forest and its known cells, with their training ``orders``, ``units`` and ``prediction``."""

    forest: RandomForestRegressionModel
    cells: DataFrame

    def save(self, path: str) -> None:
        self.forest.save(f"{path}/forest")
        self.cells.write.parquet(f"{path}/cells")

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``prediction``. The forest is only evaluated for rows in unseen cells."""
        # A struct join key makes the join null-safe.
        known_predictions = self.cells.select(
            struct(*FEATURES).alias("_cell"), col("prediction").alias("_known")
        )
        joined = features.withColumn("_cell", struct(*FEATURES)).join(
            known_predictions, "_cell", "left"
        )
        scored = _predict_with_forest(
            self.forest, _assemble_features(joined, self.cells)
        )
        return scored.select(
            *features.columns, coalesce("_known", "prediction").alias("prediction")
        )


def season_strength(trends: DataFrame) -> DataFrame:
    """Count signals and trends for each of the two sales seasons."""
    return (
        trends.filter(col("season").isin(WARM_SEASON, COLD_SEASON))
        .groupBy("season")
        .agg(
            F.sum("signal_count").alias("season_signals"),
            count("*").alias("season_trends"),
        )
    )


def with_features(sales: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add each sale's month, weekday (1 is Monday) and fashion season, and that season's trend strength."""
    is_warm = month("sale_date").between(*WARM_MONTHS)
    with_date_features = sales.withColumns(
        {
            "sale_month": month("sale_date"),
            "sale_weekday": weekday("sale_date") + 1,
            "season": when(is_warm, WARM_SEASON).when(~is_warm, COLD_SEASON),
        }
    )
    # Safe to broadcast: at most two rows.
    joined = with_date_features.join(broadcast(seasons), "season", "left")
    return joined.select(*with_date_features.columns, "season_signals", "season_trends")


def train(
    sales: DataFrame,
    seasons: DataFrame,
    registry: ModelRegistry,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> int | None:
    """Fit, evaluate on held-out orders and register the model. Return its version, or None without training orders."""
    cells = materialize(
        _aggregate_cells(
            with_features(
                split_in_scan(sales, settings.test_share, settings.seed), seasons
            )
        )
    )
    order_count, cell_count = cells.agg(F.sum("orders"), count("*")).first()
    if not order_count:
        return None
    inputs = materialize(_assemble_features(cells, cells))
    forest = _build_estimator(settings).fit(
        _build_training_points(
            inputs, order_count, math.ceil(cell_count / _CELLS_PER_TASK)
        )
    )
    scored = materialize(_predict_with_forest(forest, inputs))
    model = DemandModel(
        forest, scored.select(*FEATURES, "orders", "units", "prediction")
    )
    return registry.register(MODEL_NAME, model, asdict(settings), _evaluate(scored))


def load_latest(registry: ModelRegistry) -> DemandModel | None:
    path = registry.newest_path(MODEL_NAME)
    if path is None:
        return None
    return DemandModel(
        RandomForestRegressionModel.load(f"{path}/forest"),
        registry.spark.read.parquet(f"{path}/cells"),
    )


def training_runs(registry: ModelRegistry) -> DataFrame:
    """Return the demand model's logged runs, with their parameters and metrics as columns."""
    return registry.runs(MODEL_NAME).selectExpr(
        "model_name",
        "version",
        "run_name",
        *(
            f"int(parameters.{name}) AS {name}"
            for name in ("n_estimators", "max_depth")
        ),
        *(f"bigint(metrics.{name}) AS {name}" for name in ("total_rows", "test_rows")),
        *(f"metrics.{name} AS {name}" for name in ("r2_score", "baseline_r2")),
    )


def score_sales(
    sales: DataFrame,
    seasons: DataFrame,
    model: DemandModel | None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``prediction`` and ``split`` to each sale. The split matches training for the same scan and settings."""
    return _with_predictions(
        with_features(
            split_in_scan(sales, settings.test_share, settings.seed), seasons
        ),
        model,
    )


def forecast(
    sales: DataFrame, seasons: DataFrame, model: DemandModel | None
) -> DataFrame:
    """Forecast units per SKU and season, assuming future orders follow the historical pattern."""
    return (
        _with_predictions(with_features(sales, seasons), model)
        .groupBy("sku", "season")
        .agg(
            count("*").alias("order_lines"),
            F.sum("units_sold").alias("actual_units"),
            F.sum("prediction").alias("forecast_units"),
        )
    )


def _with_predictions(features: DataFrame, model: DemandModel | None) -> DataFrame:
    return (
        model.predict(features)
        if model
        else features.selectExpr("*", "double(NULL) AS prediction")
    )


def _aggregate_cells(split_sales: DataFrame) -> DataFrame:
    """Aggregate per-cell training statistics for fitting and test statistics for evaluation."""
    units = col("units_sold").cast("double")
    train_units, test_units = (
        when(col("split") == split, units) for split in ("train", "test")
    )
    return split_sales.groupBy(*FEATURES).agg(
        count(train_units).alias("orders"),
        F.sum(train_units).alias("units"),
        count(test_units).alias("test_orders"),
        F.sum(test_units).alias("test_units"),
        F.sum(test_units * test_units).alias("test_squares"),
        F.min(test_units).alias("test_fewest"),
        F.max(test_units).alias("test_most"),
    )


def _assemble_features(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Target-encode each row's market with its training means and assemble the ``features`` vector.

    An unseen month falls back to the market mean, and an unseen market to the overall mean. Trees do not accept
    nulls, so other missing values are imputed with -1.
    """
    mean_units = try_divide(F.sum("units"), F.sum("orders"))
    for name, group_cols in {
        "market_mean": ["market"],
        "month_mean": ["market", "sale_month"],
    }.items():
        means = cells.groupBy(struct(*group_cols).alias("_group")).agg(
            mean_units.alias(name)
        )
        df = (
            df.withColumn("_group", struct(*group_cols))
            .join(means, "_group", "left")
            .drop("_group")
        )
    market_mean = coalesce("market_mean", "overall_mean")
    numeric_features = (coalesce(name, lit(-1)) for name in NUMERIC_FEATURES)
    feature_array = array(
        market_mean, coalesce("month_mean", market_mean), *numeric_features
    )
    return df.withColumn("overall_mean", cells.agg(mean_units).scalar()).withColumn(
        "features", array_to_vector(feature_array)
    )


def _predict_with_forest(
    forest: RandomForestRegressionModel, inputs: DataFrame
) -> DataFrame:
    # Round so that floating-point error cannot push the mean of identical labels outside their range.
    return (
        forest.transform(inputs)
        .withColumn("prediction", F.round("prediction", 9))
        .drop("features")
    )


def _build_training_points(
    cells: DataFrame, total_orders: int, num_partitions: int
) -> DataFrame:
    """Convert cells to weighted training points.

    Each tree's bootstrap sample omits about a third of the points. Large cells are split into many points so that
    every tree samples them, as it would if individual orders were sampled.
    """
    num_points = least(
        ceil(col("orders") / (total_orders * _MAX_POINT_SHARE)), col("orders")
    )
    points = cells.filter("orders > 0").select(
        *FEATURES,
        "features",
        (col("units") / col("orders")).alias("label"),
        explode(
            array_repeat(try_divide("orders", num_points), num_points.cast("int"))
        ).alias("weight"),
    )
    # Deterministic partitioning and ordering make the bootstrap samples, and therefore the forest, reproducible.
    return points.repartition(num_partitions, *FEATURES).sortWithinPartitions(*FEATURES)


def _build_estimator(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        weightCol="weight",
        numTrees=settings.n_estimators,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        minWeightFractionPerNode=settings.min_leaf_share,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
    )


def _evaluate(scored_cells: DataFrame) -> dict[str, float | None]:
    """Compute test-set R-squared for the model and for a baseline: the training mean per market and month."""

    def compute_r2(prediction: str) -> Column:
        ss_residual = f"sum(test_squares - 2 * {prediction} * test_units + test_orders * {prediction} * {prediction})"
        ss_total = "sum(test_squares) - pow(sum(test_units), 2) / sum(test_orders)"
        return expr(
            f"IF(min(test_fewest) < max(test_most), 1 - try_divide({ss_residual}, {ss_total}), NULL)"
        )

    metrics = scored_cells.agg(
        expr("sum(orders + test_orders) AS total_rows"),
        F.sum("test_orders").alias("test_rows"),
        compute_r2("prediction").alias("r2_score"),
        compute_r2("nvl(month_mean, overall_mean)").alias("baseline_r2"),
    )
    return metrics.first().asDict()
