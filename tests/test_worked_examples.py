"""Check audit and analysis jobs against hand-calculated results for eight synthetic records."""

from __future__ import annotations

from datetime import datetime

import pytest

from larder.analysis import drilldowns
from larder.analysis import queries as analysis
from larder.plans.queries import current_rows
from larder.quality import queries as quality
from larder.runtime import run_concurrently
from tests.builders import make_record, collect_sorted, with_lineage, write_input

BAR = {
    "main_category_en": "Bars",
    "categories_en": "Food,Snacks,Bars",
    "brands": "Acme",
    "energy_kcal_100g": "400",
}
TEA = {
    "main_category_en": "Teas",
    "categories_en": "Food,Teas",
    "brands": "Acme, Borel",
    "product_name": "Tea",
}
RECORDS = [
    make_record("1", "2024-03-01", **BAR, nutriscore_grade="d", sugars_100g="30"),
    make_record(
        "1",
        "2025-03-01",
        **BAR,
        nutriscore_grade="b",
        sugars_100g="10",
        carbohydrates_100g="8",
        nova_group="4",
    )
    | {"source_path": "b.csv", "countries_en": "Norland, Sudia", "unique_scans_n": "30"}
    | {"ingredients_text": "Oats, SUGAR (20%), oats"},
    make_record(
        "001",
        "2024-06-01",
        **BAR,
        nutriscore_grade="e",
        sugars_100g="50",
        nova_group="2",
    )
    | {"countries_en": "Sudia", "unique_scans_n": "10", "ingredients_text": "sugar"},
    make_record(
        "2",
        "2025-01-01",
        **TEA,
        nutriscore_grade="a",
        sugars_100g="0",
        salt_100g="1",
        sodium_100g="2",
    ),
    make_record("3", None, sugars_100g="1,5"),
    make_record("3", None, sugars_100g=" 150 "),
    make_record(" ", sugars_100g=""),
    make_record("4", product_name=""),
]


def every_brand_vs_category(spark, folder):
    return drilldowns.compare_brands_to_categories(
        current_rows(spark, folder).replace("Teas", "Bars"), support=1
    )


def sugar_profile(spark, folder):
    return quality.raw_column_profile(spark, folder).filter(
        "column_name = 'sugars_100g'"
    )


def cube_without_countries(spark, folder):
    return (
        analysis.quality_cube(spark, folder)
        .filter("rollup_level IN (3, 6, 7)")
        .drop("primary_country_en")
    )


EXPECTED = {
    quality.load_reconciliation: [
        ("a.csv", 7, 1, 1, 5, 2, 2, 1, 2),
        ("b.csv", 1, 0, 0, 1, 0, 0, 0, 1),
    ],
    quality.repeated_codes: [
        ("1", 2, 2, 1, 1, datetime(2024, 3, 1), datetime(2025, 3, 1), 1),
        ("3", 2, 1, 1, 1, None, None, 2),
    ],
    sugar_profile: [("sugars_100g", 1, 1, 6, 1, 6, 5, 1)],
    quality.nutrient_consistency: [
        ("1", "sugars_over_carbohydrates", 10, 8),
        ("2", "sodium_over_salt", 2, 1),
    ],
    analysis.grade_transitions: [("D", "B", "better", 1, 1, 1)],
    analysis.category_year_end_snapshots: [
        (2024, "Bars", 2, 0, 40),
        (2025, "Bars", 2, 0.5, 30),
        (2025, "Teas", 1, 1, 0),
    ],
    cube_without_countries: [
        (3, "Bars", None, 2, 1, 0.5, 30),
        (3, "Teas", None, 1, 1, 1, 0),
        (6, None, None, 1, 1, 1, 0),
        (6, None, 2, 1, 1, 0, 50),
        (6, None, 4, 1, 1, 1, 10),
        (7, None, None, 3, 2, 2 / 3, 20),
    ],
    analysis.country_availability: [
        ("Norland", 1, 1, 0, 1, 1),
        ("Sudia", 2, 1, 1, 1, 0.5),
        ("Unknown", 1, 1, 1, 1, 1),
    ],
    every_brand_vs_category: [
        ("Acme", 2, 0.5, 2 / 3, 30, 20),
        ("Acme, Borel", 1, 1, 2 / 3, 0, 20),
    ],
    analysis.top_scanned_per_category: [
        ("Bars", 1, "1", "Oat bar", "Acme", "B", 30, 75),
        ("Bars", 2, "001", "Oat bar", "Acme", "E", 10, 25),
    ],
    analysis.ingredient_profile: [("oats", 1, 1, 1, 4), ("sugar", 2, 1, 0.5, 3)],
    analysis.category_rollup_quality: [
        ("Bars", 2, 1, 0.5, 30),
        ("Food", 3, 2, 2 / 3, 20),
        ("Snacks", 2, 1, 0.5, 30),
        ("Teas", 1, 1, 1, 0),
    ],
    analysis.brand_families: [("acme", "acme", 2, 3, 3), ("borel", "acme", 2, 1, 3)],
    analysis.duplicate_product_groups: [
        ("001", "001", 2, False),
        ("1", "001", 2, True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    write_input(folder, "raw_products", with_lineage(RECORDS))
    return dict(
        zip(
            EXPECTED,
            run_concurrently(
                spark,
                [
                    lambda job=job: collect_sorted(job(spark, folder))
                    for job in EXPECTED
                ],
            ),
        )
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_result(results, job):
    assert results[job] == EXPECTED[job]
