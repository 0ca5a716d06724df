"""Subtotals for refreshing the marts incrementally, without a full scan of the products.

When a product changes, its old values are subtracted and its new ones added. Sums use decimals to avoid
floating-point drift. There is one row per combination of mart keys, which keeps distinct counts exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    split_by_bloom_filter,
)
from larder.plans.marts import MartSpec
from larder.runtime import materialize
from larder.sources.tables import StoredTable, TableSpec

_SHARE_CONDITIONS = {
    "pct_nutriscore_ab": "nutriscore_grade IN ('A', 'B')",
    "pct_with_additives": "additives_n > 0",
    "pct_without_nutrition_data": "no_nutrition_data",
}
_AVERAGED_COLUMN_TYPES = {
    **dict.fromkeys(["nutriscore_score", "nova_group", "additives_n"], "decimal(38,0)"),
    **dict.fromkeys(["energy_kcal_100g", "sugars_100g", "salt_100g"], "decimal(38,20)"),
}
# Maps each subtotal column to its per-product SQL expression and data type.
_SUM_MEASURES = {
    "products": ("1", "bigint"),
    **{
        f"{name}_products": (condition, "bigint")
        for name, condition in _SHARE_CONDITIONS.items()
    },
    **{
        f"{name}_values": (f"{name} IS NOT NULL", "bigint")
        for name in _AVERAGED_COLUMN_TYPES
    },
    **{
        f"{name}_sum": (name, data_type)
        for name, data_type in _AVERAGED_COLUMN_TYPES.items()
    },
}

SUMMED_COLUMNS = ("nutriscore_grade", "no_nutrition_data", *_AVERAGED_COLUMN_TYPES)


def build_subtotals_spec(name: str, keys: Sequence[str], comment: str) -> TableSpec:
    """Build the spec for a table of subtotals grouped by `keys`."""
    measure_types = {
        column: data_type for column, (_, data_type) in _SUM_MEASURES.items()
    }
    return TableSpec(
        name, "stg", dict.fromkeys(keys, "string") | measure_types, comment
    )


def _select_signed_measures(
    products: DataFrame, keys: Sequence[str], sign: str = "+"
) -> DataFrame:
    signed_exprs = (
        f"{sign}zeroifnull(cast({expr} AS {data_type})) AS {name}"
        for name, (expr, data_type) in _SUM_MEASURES.items()
    )
    return products.selectExpr(*keys, *signed_exprs)


def _sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUM_MEASURES))


def compute_subtotals(products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate current products into subtotals grouped by `keys`."""
    return _sum_measures(_select_signed_measures(products, keys), keys)


def update_subtotals(
    totals: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return `totals` adjusted for the `removed` and `added` products, re-aggregating only the affected keys."""
    keys = [name for name in totals.columns if name not in _SUM_MEASURES]
    deltas = materialize(
        _sum_measures(
            _select_signed_measures(added, keys).union(
                _select_signed_measures(removed, keys, "-")
            ),
            keys,
        )
    )
    if fits_broadcast(affected_keys := deltas.select(keys)):
        affected_keys = F.broadcast(affected_keys)
        candidates = totals
        unchanged = totals.limit(0)
    else:
        candidates, unchanged = split_by_bloom_filter(totals, affected_keys)
    updated = _sum_measures(
        candidates.join(affected_keys, keys, "semi").union(deltas), keys
    )
    return (
        candidates.join(affected_keys, keys, "anti")
        .unionByName(unchanged)
        .union(updated.filter(F.col("products") > 0))
    )


def _roll_up_to_mart(totals: DataFrame, mart: MartSpec) -> DataFrame:
    measures = {
        "products_cnt": "sum(products)",
        mart.distinct_measure: f"count(DISTINCT {mart.distinct_of})",
        **{name: f"sum({name}_products) / sum(products)" for name in _SHARE_CONDITIONS},
        **{
            f"avg_{name}": f"try_divide(double(sum({name}_sum)), sum({name}_values))"
            for name in _AVERAGED_COLUMN_TYPES
        },
    }
    agg_exprs = (
        F.expr(sql).alias(name)
        for name, sql in measures.items()
        if name in mart.table.columns
    )
    return totals.groupBy(mart.key).agg(*agg_exprs)


def refresh_groups(
    table: StoredTable, mart: MartSpec, totals: DataFrame, products: DataFrame
) -> None:
    """Recompute the mart groups affected by `products` from `totals`, leaving the other rows unchanged."""
    affected_groups = materialize(products.select(mart.key).distinct())
    affected_totals = lookup_join(
        totals, affected_groups, [mart.key], "semi", spread_by=mart.distinct_of
    )
    unchanged = table.read_or_empty().join(
        broadcast_if_small(affected_groups), mart.key, "anti"
    )
    table.replace(unchanged.unionByName(_roll_up_to_mart(affected_totals, mart)))
