"""Streaming jobs for stock counts and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from selvedge.operators.feeds import INVENTORY, SALES_HISTORY
from selvedge.operators.supply import demand_per_sku, stock_per_sku, with_risk_band
from selvedge.plans.merge import MergedFeed
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.streaming.job import StreamJob


class CurrentStock(StreamJob):
    """Maintains the latest stock count per SKU and warehouse. The table holds all state, and merges are idempotent."""

    name = "current_stock"
    source = "inventory_raw"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._stock = MergedFeed(lakehouse, INVENTORY)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stock.merge(batch_df)

    def current(self) -> DataFrame:
        return self._stock.read()


class SupplyPosition(StreamJob):
    """Recomputes the risk band of each SKU with new sales, using the current contents of ``silver.inventory``."""

    name = "supply_position"
    source = "sales_history_raw"
    output_mode = "update"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._inventory = lakehouse.table("silver", INVENTORY.name)
        self._positions = KeyedTable(lakehouse, "gold", "supply_position_live", ["sku"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return demand_per_sku(SALES_HISTORY.conform(stream_df))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        demand_df = self.set_aside("sold", batch_df)
        stock_df = stock_per_sku(
            self._inventory.refresh().read().join(demand_df, "sku", "left_semi")
        )
        self._positions.upsert(with_risk_band(demand_df.join(stock_df, "sku", "left")))

    def current(self) -> DataFrame:
        return self._positions.read()
