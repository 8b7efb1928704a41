"""Classify the materials in collection requests.

Each request's materials array is classified within its row, which avoids an explode, join and re-aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from selvedge.functions.text import strip
from selvedge.material_list import MATERIAL_LIST

MaterialList = Mapping[str, Sequence[str]]

UNCLASSIFIED = "unclassified"
CLASSES = ("synthetic", "natural", UNCLASSIFIED)
CLASS_COUNTS = tuple(f"{name}_count" for name in CLASSES)
NO_MATERIALS = "no_materials"
UNSPECIFIED_MARKET = "not specified"


def normalize_material_name(material: Column | str) -> Column:
    """Trim and lowercase a material name for use as a lookup key."""
    return lower(strip(material))


def material_class(
    name: Column | str, material_list: MaterialList = MATERIAL_LIST
) -> Column:
    lookup = {
        material: class_name
        for class_name, materials in material_list.items()
        for material in materials
    }
    class_map = map_from_arrays(lit(list(lookup)), lit(list(lookup.values())))
    return coalesce(try_element_at(class_map, name), lit(UNCLASSIFIED))


def format_material_labels(classes: Column | str = "material_classes") -> Column:
    """Format each of a request's materials as ``"<material>: <class>"``, preserving order and spelling."""
    return zip_with(
        "materials",
        classes,
        lambda material, class_name: concat_ws("", material, lit(": "), class_name),
    )


def target_markets_or_default() -> Column:
    """Return a request's non-null target markets, or ``[UNSPECIFIED_MARKET]`` if there are none."""
    markets = array_compact("target_markets")
    return when(size(markets) > 0, markets).otherwise(array(lit(UNSPECIFIED_MARKET)))


def classify_materials(
    requests: DataFrame, material_list: MaterialList = MATERIAL_LIST
) -> DataFrame:
    """Explode requests into one row per material, with its 1-based position and its class."""
    exploded = requests.select(
        "request_id", posexplode("materials").alias("index", "material")
    )
    return exploded.select(
        "request_id",
        (col("index") + 1).alias("position"),
        "material",
        material_class(normalize_material_name("material"), material_list).alias(
            "material_class"
        ),
    )


def with_material_mix(
    requests: DataFrame, material_list: MaterialList = MATERIAL_LIST
) -> DataFrame:
    """Add ``material_classes`` (one per material), ``material_status`` and a count per class."""
    classes = transform(
        "materials",
        lambda material: material_class(
            normalize_material_name(material), material_list
        ),
    )
    counts = {
        count_col: expr(f"size(filter(material_classes, kind -> kind = '{name}'))")
        for name, count_col in zip(CLASSES, CLASS_COUNTS)
    }
    status = when(size("material_classes") > 0, "classified").otherwise(NO_MATERIALS)
    classified = requests.withColumn("material_classes", coalesce(classes, array()))
    return classified.withColumns({"material_status": status, **counts})


def aggregate_material_usage(
    requests: DataFrame, material_list: MaterialList = MATERIAL_LIST
) -> DataFrame:
    """Return one row per material in use, with its class and its mention, request and collection counts."""
    sorted_names = sort_array(
        transform("materials", lambda material: normalize_material_name(material))
    )
    # Duplicates are adjacent in a sorted array, so distinct requests can be counted without an extra shuffle.
    mentions = (
        requests.select("collection_id", "submitted_at", sorted_names.alias("names"))
        .select("*", posexplode_outer("names").alias("index", "material"))
        .filter("material <> ''")
        .withColumn("is_first", expr("material IS DISTINCT FROM get(names, index - 1)"))
    )
    usage = mentions.groupBy("material").agg(
        count("*").alias("mentions"),
        count_if("is_first").alias("requests"),
        count_distinct("collection_id").alias("collections"),
        F.min("submitted_at").alias("first_used_at"),
    )
    return usage.select(
        "material",
        material_class("material", material_list).alias("material_class"),
        *usage.columns[1:],
    )


def aggregate_market_exposure(
    collections: DataFrame, material_list: MaterialList = MATERIAL_LIST
) -> DataFrame:
    """Aggregate the collections' material mix by target market. Expects one request per collection."""
    exploded = with_material_mix(collections, material_list).withColumn(
        "market", explode(array_distinct(target_markets_or_default()))
    )
    totals = exploded.groupBy("market").agg(
        count("*").alias("collections"),
        count_if(col("synthetic_count") > 0).alias("with_synthetic"),
        *(F.sum(count_col).alias(count_col) for count_col in CLASS_COUNTS),
    )
    return totals.withColumn(
        "synthetic_share", try_divide("synthetic_count", expr(" + ".join(CLASS_COUNTS)))
    )
