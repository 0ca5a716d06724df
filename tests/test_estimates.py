"""Estimates and samples stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from larder.analysis import estimates, queries
from larder.plans.duckdb_sql import CURRENT_PRODUCTS, STAGING_ROWS
from tests.awkward import write_edge_case_tables
from tests.builders import make_df, collect_sorted
from tests.compare import connect, tables_folder


@pytest.fixture(scope="module", params=["shared", "awkward"])
def folder(request, tmp_path_factory):
    return (
        tables_folder("sf0.01")
        if request.param == "shared"
        else write_edge_case_tables(tmp_path_factory.mktemp("in"))
    )


@pytest.fixture(scope="module")
def exact(folder):
    connection = connect(folder)
    connection.execute(
        f"CREATE TABLE stg AS {STAGING_ROWS}; CREATE TABLE products AS {CURRENT_PRODUCTS}"
    )
    return lambda sql: connection.sql(sql).fetchall()


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], estimated: int
) -> None:
    """Assert that the last `estimated` columns are within tolerance and the rest match exactly."""
    assert [row[:-estimated] for row in actual] == [
        row[:-estimated] for row in expected
    ]
    pairs = [
        pair
        for row, expected_row in zip(actual, expected)
        for pair in zip(row[-estimated:], expected_row[-estimated:])
    ]
    assert all(
        abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        for estimate, exact_count in pairs
    )


def test_distinct_counts_per_country(spark, folder, exact):
    expected = exact("""
        SELECT primary_country_en IS NULL, coalesce(primary_country_en, ''), count(*), count(DISTINCT product_code),
            count(DISTINCT brand_name), count(DISTINCT main_category_en)
        FROM stg GROUP BY ROLLUP (primary_country_en) ORDER BY ALL""")
    assert_close_counts(
        collect_sorted(queries.approx_mart_distincts(spark, folder)),
        expected,
        estimated=3,
    )


def test_rolling_distinct_counts(spark, folder, exact):
    expected = exact("""
        WITH dated AS (SELECT product_code, last_modified_month AS m FROM stg WHERE last_modified_ts IS NOT NULL)
        SELECT own.m, count(*) FILTER (d.m = own.m), count(DISTINCT product_code) FILTER (d.m = own.m),
            count(DISTINCT product_code)
        FROM (SELECT DISTINCT m FROM dated) own JOIN dated d ON date_diff('month', d.m, own.m) BETWEEN 0 AND 11
        GROUP BY 1 ORDER BY 1""")
    assert_close_counts(
        collect_sorted(queries.approx_rolling_edited_products(spark, folder)),
        expected,
        estimated=2,
    )


def test_quantiles(spark, folder, exact):
    groups = exact(
        """
        SELECT main_category_en, name, list(value ORDER BY value)
        FROM (UNPIVOT products ON energy_kcal_100g, sugars_100g, salt_100g) GROUP BY ALL ORDER BY ALL"""
    )
    actual = collect_sorted(queries.approx_nutrient_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (category, nutrient, len(values)) for category, nutrient, values in groups
    ]
    for (_, _, n, *quantiles), (_, _, values) in zip(actual, groups):
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                estimate
                in values[
                    max(math.floor((q - 0.01) * n) - 1, 0) : math.ceil((q + 0.01) * n)
                ]
            )


def test_frequent_values(spark, folder, exact):
    columns = ", ".join(estimates.KEY_COLUMNS)
    counts = exact(
        f"SELECT (name, value), count(*) FROM (UNPIVOT stg ON {columns}) GROUP BY 1"
    )
    counts, [(total,)] = dict(counts), exact("SELECT count(*) FROM stg")
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(queries.approx_frequent_values(spark, folder))
    }
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
        actual
    )
    assert all(
        counts[key] >= 0.005 * total >= abs(counts[key] - estimate)
        for key, estimate in actual.items()
    )


def test_stratified_sample_takes_ten_percent_of_each_category(spark, folder, exact):
    sample = queries.stratified_product_sample(spark, folder).toPandas()
    category_counts = dict(
        exact("SELECT main_category_en, count(*) FROM products GROUP BY 1")
    )
    weights = sample.groupby("main_category_en").sample_weight
    assert sample.product_code.is_unique
    assert weights.size().to_dict() == {
        category: math.ceil(n / 10) for category, n in category_counts.items()
    }
    assert weights.sum().to_dict() == pytest.approx(category_counts)
    weight_by_grade = sample.groupby("nutriscore_grade").sample_weight.sum()
    for grade, count in exact(
        "SELECT nutriscore_grade, count(*) FROM products GROUP BY 1"
    ):
        assert abs(weight_by_grade.get(grade, 0) - count) / sum(
            category_counts.values()
        ) <= 3 / math.sqrt(len(sample))


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    rows = [(str(n), "Bars") for n in range(100)]

    def draw_sample(input_rows: list[tuple], seed: int) -> list[tuple]:
        products_df = make_df(
            spark, "product_code string, main_category_en string", input_rows
        )
        return collect_sorted(estimates.stratified_sample(products_df, seed=seed))

    assert draw_sample(rows[::-1], 1) == draw_sample(rows, 1) != draw_sample(rows, 2)


def test_healthier_alternatives_are_nearest_neighbors(spark, folder, exact):
    expected = exact(
        """
        WITH points AS (
            SELECT *, [fat_100g, carbohydrates_100g, sugars_100g, proteins_100g] AS point FROM products
            WHERE main_category_en <> 'Unknown' AND len(list_filter(point, lambda x: x BETWEEN 0 AND 100)) = 4)
        SELECT a.product_code, min(list_distance(a.point, b.point))
        FROM points a JOIN points b USING (main_category_en)
        WHERE a.nutriscore_grade IN ('D', 'E') AND b.nutriscore_grade IN ('A', 'B', 'C') GROUP BY 1"""
    )
    actual = queries.healthier_alternatives(spark, folder).collect()
    assert len(actual) == len(expected) > 0
    assert {row.product_code: row.distance for row in actual} == pytest.approx(
        dict(expected)
    )
