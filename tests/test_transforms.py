"""Unit tests for the staging, dimension, fact, mart and report transforms."""

from __future__ import annotations

from larder.plans import core, marts
from larder.reports import business
from tests.builders import make_df, make_record, make_staging_df, collect_sorted


def make_current_products_df(spark, *records):
    return core.current_products(make_staging_df(spark, *records))


def test_staging_requires_product_code_and_at_least_one_name(spark):
    staging_df = make_staging_df(
        spark,
        make_record(" 001 ", brands_en=" ", brands="X,Y"),
        make_record(
            "002", product_name="\t", abbreviated_product_name="", generic_name="Bar"
        ),
        make_record("003", product_name=" "),
        make_record(" "),
    )
    expected = [("001", "Oat bar", "X,Y"), ("002", "Bar", "Unknown")]
    assert (
        collect_sorted(staging_df.select("product_code", "product_name", "brand_name"))
        == expected
    )


def test_selects_latest_version_by_timestamp_then_file_then_position(spark):
    products_df = make_current_products_df(
        spark,
        make_record("dated", "1960-01-01", brands="wins"),
        make_record("dated", None),
        make_record("file", source_path="b.csv", brands="wins"),
        make_record("file", source_path="B.csv"),
        make_record("position"),
        make_record("position", brands="wins"),
    )
    assert collect_sorted(products_df.select("brand_name")) == [("wins",)] * 3


def test_out_of_range_latest_version_drops_product_from_fact_but_counts_in_dimension(
    spark,
):
    staging_df = make_staging_df(
        spark,
        make_record("1", "2024-01-01", sugars_100g="5"),
        make_record("1", "2024-01-02", sugars_100g="150"),
        *(
            make_record(sugar, sugars_100g=sugar, main_category_en="bars")
            for sugar in ["0", "100", "?", "-1", "100.25", "NaN"]
        ),
    )
    categories_df = core.dim_main_category(staging_df)
    assert collect_sorted(categories_df) == [(1, "Unknown", 2), (2, "bars", 6)]
    fact_df = core.fact_products_current(staging_df, categories_df)
    assert collect_sorted(fact_df.select("product_code", "category_id")) == [
        ("0", 2),
        ("100", 2),
        ("?", 2),
    ]


def test_shares_count_all_products_and_averages_ignore_nulls(spark):
    products_df = make_current_products_df(
        spark,
        make_record("1", additives_n="2"),
        make_record("2", additives_n="0"),
        make_record("3"),
    )
    brand = marts.mart_brand_quality(products_df).first()
    assert (brand.pct_with_additives, brand.avg_additives_n, brand.avg_sugars_100g) == (
        1 / 3,
        1.0,
        None,
    )
    assert (
        marts.mart_brand_quality(products_df, share_scale=1).first().pct_with_additives
        == 0.3
    )


def test_grade_coverage_includes_unused_and_unmatched_grades(spark):
    coverage_df = core.grade_coverage(
        core.dim_nutriscore(spark),
        make_current_products_df(spark, make_record("1", nutriscore_grade="x")),
    )
    by_grade = {
        row.nutriscore_grade: (row.severity_rank, row.products_cnt)
        for row in coverage_df.collect()
    }
    assert len(by_grade) == 7
    assert (by_grade["A"], by_grade["UNKNOWN"], by_grade["X"]) == (
        (1, 0),
        (99, 0),
        (None, 1),
    )


def test_ranking_filters_by_min_product_count_and_sorts_nulls_last(spark):
    mart_df = make_df(
        spark,
        "main_category_en string, products_cnt bigint, avg_sugars_100g double, avg_energy_kcal_100g double",
        [
            ("none", 500, None, 1.0),
            ("a", 100, 9.0, 1.0),
            ("small", 99, 50.0, 1.0),
            ("B", 100, 9.0, 1.0),
        ],
    )
    assert [row[0] for row in business.sugariest_categories(mart_df).collect()] == [
        "B",
        "a",
        "none",
    ]
    assert [
        row[0] for row in business.sugariest_categories(mart_df, k=1).collect()
    ] == ["B"]


def test_fact_reports_are_sorted(spark):
    products_df = make_current_products_df(
        spark,
        make_record("1", None, nutriscore_grade="e"),
        make_record("2", "2030-01-01", nutriscore_grade="e", nova_group="4"),
        make_record("3", nutriscore_grade="e", nova_group="1"),
        make_record("4", nutriscore_grade="a", nova_group="4"),
    )
    assert list(map(tuple, business.grade_distribution(products_df).collect())) == [
        ("E", 3, 75.0),
        ("A", 1, 25.0),
    ]
    cells = [row[:2] for row in business.nova_grade_matrix(products_df).collect()]
    assert cells == [(1, "E"), (4, "A"), (4, "E"), (None, "E")]
    assert [row[0].year for row in business.freshness(products_df).collect()] == [
        2030,
        2024,
        1970,
    ]
