"""Price elasticity: the percentage change in units per order for a one percent price increase.

Fits a least-squares regression of log units on log price for each SKU, with one intercept per market. Prices are
therefore only compared within a market, where they share a currency, and never across different garments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from selvedge.functions.casts import as_double, as_int
from selvedge.models.registry import ModelRegistry
from selvedge.operators.skew import lookup_join
from selvedge.sources.scratch import materialize

MODEL_NAME = "price_sensitivity_model"


@dataclass(frozen=True)
class PriceModel:
    """``slopes`` holds ``elasticity`` and R-squared per SKU; ``centres`` holds mean log values per SKU and market."""

    slopes: DataFrame
    centres: DataFrame

    def save(self, path: str) -> None:
        self.slopes.write.parquet(f"{path}/slopes")
        self.centres.write.parquet(f"{path}/centres")

    def by_sku(self) -> DataFrame:
        """Return the slopes rounded to six decimal places.

        Both ``elasticity`` and ``r2_score`` are null if the price never varies. ``r2_score`` is also null if units
        never vary.
        """
        return self.slopes.withColumns(
            {name: F.round(name, 6) for name in ("elasticity", "r2_score")}
        )

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add ``predicted_units``, the typical order quantity for each ``sku``, ``market`` and ``unit_price``.

        The prediction is null if the SKU has no sales in that market. Price is ignored for SKUs never repriced.
        """
        with_centres = lookup_join(offers, self.centres, ["sku", "market"], "left")
        with_elasticity = lookup_join(
            with_centres,
            self.slopes.select("sku", "elasticity").fillna(0),
            ["sku"],
            "left",
        )
        predicted_units = exp(
            col("log_units")
            + col("elasticity") * (log("unit_price") - col("log_price"))
        )
        return with_elasticity.select(
            *offers.columns, predicted_units.alias("predicted_units")
        )


def filter_valid_orders(priced_sales: DataFrame) -> DataFrame:
    """Cast raw order lines and keep those with a SKU, a market, positive units and a positive, finite price."""
    typed = priced_sales.select(
        "sku", "market", as_double("unit_price"), as_int("units_sold")
    )
    with_valid_keys = typed.toDF("sku", "market", "unit_price", "units_sold").filter(
        "sku IS NOT NULL AND market IS NOT NULL"
    )
    return with_valid_keys.filter(
        "units_sold > 0 AND unit_price > 0 AND unit_price < double('inf')"
    )


def fit(orders: DataFrame) -> PriceModel:
    """Fit the model with a single aggregation over the orders. Later steps use one row per SKU and market."""
    log_price = log("unit_price")
    log_units = log("units_sold")

    def null_if_constant(moment: Column, *columns: str) -> Column:
        """Return null if any column is constant, since its deviations would only be rounding errors."""
        return when(
            least(lit(True), *(F.min(column) < F.max(column) for column in columns)),
            moment,
        )

    moments = orders.groupBy("sku", "market").agg(
        count("*").alias("order_lines"),
        avg(log_price).alias("log_price"),
        avg(log_units).alias("log_units"),
        null_if_constant(regr_sxx(log_units, log_price), "unit_price").alias("xx"),
        null_if_constant(regr_syy(log_units, log_price), "units_sold").alias("yy"),
        null_if_constant(
            regr_sxy(log_units, log_price), "unit_price", "units_sold"
        ).alias("xy"),
    )
    moments = materialize(moments)
    sum_xy = coalesce(F.sum("xy"), lit(0))
    elasticity = try_divide(sum_xy, F.sum("xx"))
    slopes = moments.groupBy("sku").agg(
        F.sum("order_lines").alias("order_lines"),
        count("*").alias("markets"),
        elasticity.alias("elasticity"),
        try_divide(elasticity * sum_xy, F.sum("yy")).alias("r2_score"),
    )
    return PriceModel(slopes, moments.select("sku", "market", "log_price", "log_units"))


def train(orders: DataFrame, registry: ModelRegistry) -> int | None:
    """Fit and register a model on ``filter_valid_orders`` output. Return its version, or None for empty input."""
    model = fit(orders)
    summary = model.slopes.agg(
        F.sum("order_lines").alias("order_lines"),
        count("*").alias("skus"),
        count("elasticity").alias("repriced_skus"),
        avg("elasticity").alias("mean_elasticity"),
        avg("r2_score").alias("mean_r2_score"),
    ).first()
    if not summary.skus:
        return None
    return registry.register(
        MODEL_NAME,
        model,
        {"form": "log-log", "intercepts": "per market"},
        summary.asDict(),
    )


def load_newest(registry: ModelRegistry) -> PriceModel | None:
    path = registry.newest_path(MODEL_NAME)
    if path is None:
        return None
    return PriceModel(
        *(
            registry.spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("slopes", "centres")
        )
    )
