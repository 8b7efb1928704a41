"""Gold entity tables queried by planners and specialists: collections, materials and garments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from selvedge.operators.approvals import approval_state
from selvedge.operators.collections import collection_profiles
from selvedge.operators.garments import garment_profiles
from selvedge.operators.materials import aggregate_material_usage
from selvedge.plans import gold
from selvedge.sources.lakehouse import Lakehouse


def refresh(lakehouse: Lakehouse, requests: DataFrame, sku_links: DataFrame) -> None:
    """Rebuild the three entity tables from all requests and SKU links, the decision log and the silver tables."""
    publish_collections(lakehouse, requests, gold.table(lakehouse, "decisions").read())
    publish_materials(lakehouse, requests)
    sales, inventory = (
        lakehouse.table("silver", name).read()
        for name in ("sales_history", "inventory")
    )
    publish_garments(lakehouse, sales, inventory, sku_links, requests)


def publish_collections(
    lakehouse: Lakehouse, requests: DataFrame, decisions: DataFrame
) -> DataFrame:
    profiles = collection_profiles(requests, approval_state(decisions))
    return lakehouse.table("gold", "collections").overwrite(profiles).read()


def publish_materials(lakehouse: Lakehouse, requests: DataFrame) -> DataFrame:
    return (
        lakehouse.table("gold", "materials")
        .overwrite(aggregate_material_usage(requests))
        .read()
    )


def publish_garments(
    lakehouse: Lakehouse,
    sales: DataFrame,
    inventory: DataFrame,
    sku_links: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    return (
        lakehouse.table("gold", "garments")
        .overwrite(garment_profiles(sales, inventory, sku_links, requests))
        .read()
    )
