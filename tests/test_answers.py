"""Tests for question parsing, answering and SQL example validation. All questions and statements are synthetic."""

from __future__ import annotations

import pytest

from larder.assistant import answers, examples, gold
from larder.assistant.context import build_lexicon
from larder.assistant.wording import parse_questions
from larder.plans.access import query_tables
from larder.plans.catalog import DIM_NUTRISCORE
from larder.plans.warehouse import scratch_warehouse
from larder.runtime import materialize
from larder.sources.inputs import INPUT_SCHEMAS
from tests.builders import build, make_df, make_record, collect_sorted, make_embedding

SUGAR = "avg_sugars_100g"
SALT = "avg_salt_100g"
SHARE = "pct_nutriscore_ab"
CONTEXT_ENTRIES = [
    (
        1,
        "instruction",
        None,
        None,
        "When asked for salt per aisle, an aisle is a main category.",
        None,
    ),
    (2, "table", "mart_brand_quality", None, "Holds one row per brand.", None),
    (
        3,
        "sql_pair",
        None,
        None,
        "Found by its embedding alone.\nselect 1",
        make_embedding(1),
    ),
]


@pytest.fixture(scope="module")
def entries(spark):
    return make_df(spark, INPUT_SCHEMAS["warehouse_entries"], CONTEXT_ENTRIES)


@pytest.fixture(scope="module")
def stocked(spark):
    """Build a warehouse with 60 bars of one brand, 50 of another and 30 teas, each tea from a different country."""
    product_specs = (
        [("Acme", "Oat bars", "10")] * 60
        + [("Borel", "BARS", "40")] * 50
        + [("Cady", "Barsley teas", "0")] * 30
    )
    records = (
        make_record(
            str(code),
            brands=brand,
            main_category_en=category,
            sugars_100g=sugar,
            countries_en=str(max(code, 110)),
        )
        for code, (brand, category, sugar) in enumerate(product_specs)
    )
    return build(scratch_warehouse(spark), *records)


def test_parses_question_phrasings(spark, entries):
    cases = {
        "Calories for ALL-DAY bars by country please": (
            "primary_country_en",
            "avg_energy_kcal_100g",
            "all day bars",
        ),
        "Salt for each aisle": ("main_category_en", SALT, ""),
        "Saturated fat per brand": ("brand_name", "avg_saturated_fat_100g", ""),
        "Quick one: salt per brand for sugar candies 🙂": (
            "brand_name",
            SALT,
            "sugar candies",
        ),
        "Which brands have the least sugar?": (
            "brand_name",
            SUGAR,
            "",
            50,
            SUGAR,
            False,
            20,
        ),
        "The 7 highest in salt per brand, from 20 products up.": (
            "brand_name",
            SALT,
            "",
            20,
            SALT,
            True,
            7,
        ),
        "Top 3 healthiest aisles for rustic goods": (
            "main_category_en",
            SHARE,
            "rustic",
            100,
            SHARE,
            True,
            3,
        ),
        "The meaning of the fat field for teas": "not_a_query",
        None: "not_a_query",
        "Total sugar per brand": "not_understood",
        "Top brands by sugar > 50": "not_understood",
        "Brands with the most sugar and the least salt": "not_understood",
        "Top 5 brands per country by sugar": "not_understood",
        "Sugar per brand " + "again " * 30_000: "not_understood",
    }
    questions_df = materialize(
        make_df(spark, "question_id int, question_text string", enumerate(cases))
    )
    for row, expected in zip(
        sorted(parse_questions(questions_df, build_lexicon(entries)).collect()),
        cases.values(),
    ):
        if isinstance(expected, str):
            assert (row.declined, row.reading) == (expected, None)
        else:
            dimensions, measures, *rest = row.reading
            assert (*dimensions, measures[1], *rest) == (
                *expected,
                0,
                None,
                None,
                None,
            )[:7]


def test_answers_match_results_of_reported_sql(spark, stocked, entries):
    expected = {
        "Sugar per brand for bars, please": [("Acme", 60, 10), ("Borel", 50, 40)],
        "Which brands have the most sugar?": [
            ("Borel", 50, 40, None),
            ("Acme", 60, 10, None),
        ],
        "Which 1 brand has the least sugar?": [("Acme", 60, 10, None)],
        "Salt per country": [
            ("110", 111, None),
            *((str(code), 1, None) for code in range(111, 140)),
        ],
        "Salt per brand for unicorns'; DROP TABLE x": [],
    }
    question_rows = [
        (i, None, text, None, make_embedding(1))
        for i, text in enumerate([*expected, "Show a picnic poem"])
    ]
    requests = []

    def spy_write_sql(request, errors):
        requests.append(request)
        return answers.write_sql(request, errors)

    questions_df = make_df(
        spark, INPUT_SCHEMAS["assistant_questions"], question_rows * 2
    )
    result = answers.answer_questions(stocked, questions_df, entries, spy_write_sql)
    rows = sorted(result.questions.collect())
    cells = result.cells.collect()
    assert [row.status for row in rows] == ["answered"] * 4 + ["no_data", "not_a_query"]
    assert len(requests) == 3 and "mart_brand_quality" in rows[1].sql_text
    assert all(
        CONTEXT_ENTRIES[2][4] in [entry.entry_text for entry in request.context]
        for request in requests
    )
    for row, answer in zip(rows, expected.values()):
        sql_rows, is_ranking = (
            query_tables(stocked, row.sql_text).collect(),
            "LIMIT" in row.sql_text,
        )
        assert (
            sql_rows if is_ranking else sorted(sql_rows),
            row.rows_cnt,
            row.corrections,
        ) == (answer, len(answer), 0)
        assert {cell[1:] for cell in cells if cell.answer_id == row.answer_id} == {
            (sql_row.group_name, rank if is_ranking else None, column, sql_row[column])
            for rank, sql_row in enumerate(sql_rows, 1)
            for column in list(sql_row.asDict())[1:]
        }


def test_sql_correction_stops_after_three_retries(stocked, entries):
    error_counts = []

    def write_failing_sql(request, errors):
        error_counts.append(len(errors))
        expression = (
            "nothing" if len(errors) % 2 else "1 / (products_cnt - products_cnt)"
        )
        return f"SELECT '' AS subject, '' AS group_name, products_cnt, {expression} AS {SALT} FROM mart_brand_quality"

    assert (
        answers.answer_texts(stocked, ["Salt per brand"], entries, write_failing_sql)
        .questions.first()
        .status
        == "failed"
    )
    assert error_counts == [0, 1, 2, 3]


def test_gold_answers_are_scored_against_reports(stocked, entries, monkeypatch):
    sugar_question = gold.GOLD_QUESTIONS[2]
    mismatched_questions = sugar_question._replace(
        text="Which brands have the least sugar?"
    ), sugar_question._replace(text="A poem")
    monkeypatch.setattr(
        gold, "GOLD_QUESTIONS", gold.GOLD_QUESTIONS + mismatched_questions
    )
    gold.answer_gold_questions(stocked, entries)
    assert [row[3] for row in collect_sorted(stocked[gold.GOLD_SCORES].read())] == [
        1
    ] * 7 + [0, 0]


def test_validates_sql_examples_and_rejects_writes(spark, stocked):
    cases = {
        "SELECT brand_name, products_cnt, double('NaN') FROM MART_BRAND_QUALITY; -- not dim_nutriscore;": (
            "mart_brand_quality",
            3,
            3,
            140,
        ),
        "with products_stg as (select severity_rank r from dim_nutriscore) "
        "select r, r from products_stg where r < (select count(*) / 70 from raw_products)": (
            "dim_nutriscore,raw_products",
            1,
            2,
            2,
        ),
        "select '; -- delete from nowhere'": ("", 1, 1, 0),
        " \t": "no_sql",
        "-- to do": "not_a_query",
        "select 1; select 2": "not_a_query",
        "select 1) union (select 2": "not_a_query",
        f"with s as (select 'S', 'S', 6) insert into {stocked[DIM_NUTRISCORE].name} table s": "not_a_query",
        "select java_method('java.lang.System', 'gc')": "not_a_query",
        "select transform(1) using 'cat' from dim_nutriscore": "not_a_query",
        "select nothing from dim_nutriscore union select 1 from mart_month_quality": "unknown_table",
        "select brand_name, count(*) from fact_products_current": "failed",
        "select date(brand_name) from fact_products_current": "failed",
    }
    texts = [*(f"A question?\n{statement}" for statement in cases), "select 1", None]
    sql_pairs = [
        (entry_id, "sql_pair", None, None, text, None)
        for entry_id, text in enumerate(texts, 10)
    ]
    report = collect_sorted(
        examples.check_sql_examples(
            stocked, make_df(spark, INPUT_SCHEMAS["warehouse_entries"], sql_pairs)
        )
    )
    assert [row[2:6] if row[1] == "ok" else row[1] for row in report] == [
        *cases.values(),
        "no_sql",
        "no_sql",
    ]
    assert all(
        row[6] is None if row[1] == "ok" else row[6] and row[2:6] == (None,) * 4
        for row in report
    )
    assert stocked[DIM_NUTRISCORE].read().count() == 6
