"""Relationship analyses: category hierarchy, brand families, duplicate products and healthier alternatives."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import list_items
from larder.operators.graphs import connected_components, shortest_hops
from larder.operators.joins import lookup_join
from larder.operators.nearest import nearest_in_group
from larder.runtime import materialize
from larder.schemas import UNKNOWN_LABEL

COMPARED_NUTRIENTS = ("fat_100g", "carbohydrates_100g", "sugars_100g", "proteins_100g")


def _build_adjacent_edges(df: DataFrame, array_col: str) -> DataFrame:
    """Build an edge from each element of `array_col` to the preceding element."""
    edge_count = F.greatest(F.size(array_col) - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice(array_col, 2, edge_count), F.slice(array_col, 1, edge_count)
    )
    return df.select(F.inline(pairs).alias("src", "dst"))


def _with_component(
    df: DataFrame, node_col: str, edges: DataFrame, spread_by: str
) -> DataFrame:
    """Add the connected `component` of each row's `node_col`. An isolated node is its own component."""
    labels = materialize(
        connected_components(edges).withColumnRenamed("node", node_col)
    )
    labelled = lookup_join(df, labels, [node_col], "left", spread_by=spread_by)
    return labelled.withColumn("component", F.coalesce("component", node_col))


def build_category_ancestors(raw: DataFrame) -> DataFrame:
    """Derive every `ancestor` of each `category` from all category lists, with the minimum number of `hops`."""
    paths = (
        raw.select("categories_en")
        .distinct()
        .select(list_items("categories_en").alias("path"))
    )
    return shortest_hops(_build_adjacent_edges(paths, "path")).toDF(
        "category", "ancestor", "hops"
    )


def find_brand_families(products: DataFrame) -> DataFrame:
    """Assign each brand to a family: a connected component of brands that co-occur on products."""
    brand_lists = materialize(
        products.filter(F.col("brand_name") != UNKNOWN_LABEL)
        .groupBy("brand_name")
        .count()
        .select(
            "count",
            F.array_distinct(F.transform(list_items("brand_name"), F.lower)).alias(
                "brands"
            ),
        )
    )
    # A product's brands all share one family, so the family total counts it only under its first brand.
    brands = (
        brand_lists.select("count", F.posexplode("brands").alias("position", "brand"))
        .groupBy("brand")
        .agg(
            F.sum("count").alias("products_cnt"),
            F.sum(F.when(F.col("position") == 0, F.col("count"))).alias("led"),
        )
    )
    members = materialize(
        _with_component(
            brands, "brand", _build_adjacent_edges(brand_lists, "brands"), "brand"
        )
    )
    families = members.groupBy("component").agg(
        F.min("brand").alias("family"),
        F.count("*").alias("family_brands_cnt"),
        F.sum("led").alias("family_products_cnt"),
    )
    return lookup_join(
        members, materialize(families), ["component"], "inner", spread_by="brand"
    ).select(
        "brand", "family", "family_brands_cnt", "products_cnt", "family_products_cnt"
    )


def find_duplicate_product_groups(products: DataFrame) -> DataFrame:
    """Group duplicate products and flag the most recently modified in each group with `is_survivor`.

    Products match if their codes differ only in leading zeros, or if their name, brand and energy
    are equal. Products sharing a match key are linked to a single hub to avoid pairwise edges.
    """
    match_keys = ["name", "brand", "energy"]
    normalized = materialize(
        products.select(
            "product_code",
            "last_modified_ts",
            F.ltrim("product_code", F.lit("0")).alias("bare_code"),
            F.lower("product_name").alias("name"),
            F.when(F.col("brand_name") != UNKNOWN_LABEL, F.lower("brand_name")).alias(
                "brand"
            ),
            F.col("energy_kcal_100g").alias("energy"),
        )
    )
    matchable = normalized.dropna(subset=match_keys)
    hubs = matchable.groupBy(*match_keys).agg(
        F.min("bare_code").alias("dst"), F.count("*").alias("alike")
    )
    duplicate_keys = materialize(hubs.filter(F.col("alike") > 1))
    matches = lookup_join(
        matchable, duplicate_keys, match_keys, "inner", spread_by="product_code"
    )
    edges = matches.select(F.col("bare_code").alias("src"), "dst")
    members = materialize(
        _with_component(
            normalized.drop(*match_keys), "bare_code", edges, "product_code"
        )
    )

    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col("last_modified_ts")
    groups = members.groupBy("component").agg(
        F.min("product_code").alias("group_code"),
        F.count("*").alias("group_size"),
        F.min(F.struct(age.isNull(), age, "product_code"))["product_code"].alias(
            "survivor"
        ),
    )
    duplicate_groups = materialize(groups.filter(F.col("group_size") > 1))
    return lookup_join(
        members, duplicate_groups, ["component"], "inner", spread_by="product_code"
    ).select(
        "product_code",
        "group_code",
        "group_size",
        (F.col("product_code") == F.col("survivor")).alias("is_survivor"),
    )


def find_healthier_alternatives(products: DataFrame) -> DataFrame:
    """For each D or E product, find the nearest A, B or C product by nutrient values in the same category."""
    has_valid_nutrients = reduce(
        and_, (F.col(name).between(0, 100) for name in COMPARED_NUTRIENTS)
    )
    comparable = materialize(
        products.filter(
            has_valid_nutrients & (F.col("main_category_en") != UNKNOWN_LABEL)
        ).select(
            "product_code", "main_category_en", "nutriscore_grade", *COMPARED_NUTRIENTS
        )
    )
    poorly_graded = comparable.filter(F.col("nutriscore_grade").isin("D", "E"))
    candidates = comparable.filter(
        F.col("nutriscore_grade").isin("A", "B", "C")
    ).withColumnsRenamed(
        {"product_code": "alternative_code", "nutriscore_grade": "alternative_grade"}
    )
    return nearest_in_group(
        poorly_graded,
        candidates,
        "product_code",
        "main_category_en",
        COMPARED_NUTRIENTS,
        bounds=(0, 100),
    )
