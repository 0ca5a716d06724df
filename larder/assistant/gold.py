"""Evaluate the assistant on gold business questions, using the standard reports as ground truth."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.assistant.answers import answer_texts
from larder.operators.ranking import position_in_partition
from larder.plans.catalog import BRAND_MART, CATEGORY_MART, COUNTRY_MART, FACT
from larder.plans.warehouse import Warehouse
from larder.reports import business
from larder.runtime import materialize, union_by_name
from larder.sources.tables import TableSpec

GOLD_SCORES = TableSpec(
    "gold_question_scores",
    "marts",
    {"question_no": "int", "status": "string", "sql_text": "string", "score": "double"},
    "For each gold question, the share of cells in which the assistant's answer and the report agree.",
)


class GoldQuestion(NamedTuple):
    """A question with its source table and reference report. The report's first `keys` columns are grouping keys."""

    text: str
    table: TableSpec
    report: Callable[[DataFrame], DataFrame]
    is_ranking: bool = True
    keys: int = 1


GOLD_QUESTIONS = (
    GoldQuestion(
        "Which categories hold the most products?",
        CATEGORY_MART,
        lambda mart: business.top_categories(mart, k=20).drop("pct_nutriscore_ab"),
    ),
    GoldQuestion(
        "Which categories are healthiest by A/B grade share?",
        CATEGORY_MART,
        lambda mart: business.healthiest_categories(mart, k=20),
    ),
    GoldQuestion(
        "Which large brands average the most sugar?",
        BRAND_MART,
        business.sugariest_brands,
    ),
    GoldQuestion(
        "Which countries offer the best products?",
        COUNTRY_MART,
        lambda mart: business.country_ranking(mart).drop("pct_without_nutrition_data"),
    ),
    GoldQuestion(
        "How do products spread over nutrition grades?",
        FACT,
        business.grade_distribution,
        is_ranking=False,
    ),
    GoldQuestion(
        "How does processing level relate to grade, sugar and salt?",
        FACT,
        business.nova_grade_matrix,
        is_ranking=False,
        keys=2,
    ),
    GoldQuestion(
        "Which 5 large brands average the least sugar?",
        BRAND_MART,
        business.least_sugary_brands,
    ),
)

_CELL_KEYS = ["question_no", "group_name", "measure"]


def _build_expected_cells(
    warehouse: Warehouse, question_no: int, question: GoldQuestion
) -> DataFrame:
    report = question.report(warehouse[question.table].read())
    group_keys = report.columns[: question.keys]
    measures = report.columns[question.keys :]
    wide_df = report.select(
        F.lit(question_no).alias("question_no"),
        F.concat_ws(
            "/",
            *(F.coalesce(F.col(key).cast("string"), F.lit("")) for key in group_keys),
        ).alias("group_name"),
        # A ranking is small and sorted within a single partition, so row position gives the rank.
        F.when(F.lit(question.is_ranking), position_in_partition() + 1).alias(
            "report_rank"
        ),
        *(F.col(measure).cast("double") for measure in measures),
    )
    return wide_df.unpivot(wide_df.columns[:3], None, "measure", "report_value")


def answer_gold_questions(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Run the assistant on the gold question texts, write `GOLD_SCORES`, and return its answers."""
    answers = answer_texts(
        warehouse, [question.text for question in GOLD_QUESTIONS], entries
    )
    questions = answers.questions.withColumnRenamed("question_id", "question_no")
    actual = materialize(
        questions.join(answers.cells, "answer_id").select(
            *_CELL_KEYS, "answer_rank", "value"
        )
    )

    expected = union_by_name(
        _build_expected_cells(warehouse, *numbered)
        for numbered in enumerate(GOLD_QUESTIONS, 1)
    )
    comparison = actual.withColumn("given", F.lit(True)).join(
        expected.withColumn("expected", F.lit(True)), _CELL_KEYS, "full"
    )
    is_match = F.expr(
        "given AND expected AND answer_rank <=> report_rank"
        " AND (value <=> report_value OR abs(value - report_value) <= 1e-9 * abs(report_value))"
    )
    match_rates = comparison.groupBy("question_no").agg(
        (F.count_if(is_match) / F.count("*")).alias("share")
    )
    # When the report is empty, 'no_data' counts as correct but declining the question does not.
    score = F.coalesce("share", (F.col("status") == "no_data").cast("double"))
    scores = questions.join(match_rates, "question_no", "left").withColumn(
        "score", score
    )
    warehouse[GOLD_SCORES].replace(scores.select(*GOLD_SCORES.columns))
    return actual
