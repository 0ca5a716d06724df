"""Answer a log of questions in batch by running SQL on the warehouse.

Questions with the same query shape (dimensions and whether there is a subject) share one statement.
The number of statements generated and run is therefore bounded by the vocabulary, not the size of
the log. Equivalent questions share one answer.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.assistant.context import Entry, retrieve_contexts, build_lexicon
from larder.assistant.vocabulary import MEASURES
from larder.assistant.wording import MAX_SUBJECT_WORDS, parse_questions
from larder.functions.text import words
from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.plans.access import query_tables
from larder.plans.catalog import ANALYST_TABLES, FACT
from larder.plans.warehouse import Warehouse
from larder.runtime import (
    create_local_df,
    materialize,
    create_empty_df,
    run_concurrently,
    union_by_name,
)
from larder.sources.tables import TableSpec

logger = logging.getLogger(__name__)

MAX_CORRECTIONS = 3

SUBJECTS = TableSpec(
    "category_subjects",
    "marts",
    {"main_category_en": "string", "subject": "string"},
    "Every run of words in a category's name, by which a question can pick the category.",
)

# Shares often tie, so break ties by descending group size, as the reports do.
_SIZE_TIEBREAK_MEASURE = "pct_nutriscore_ab"
_MAX_RANKING_ROWS = 999
_CELLS_SCHEMA = (
    "answer_id bigint, group_name string, answer_rank int, measure string, value double"
)


@dataclass(frozen=True)
class SqlRequest:
    """Specification for a SQL statement that must return `subject`, `group_name` and the `measures`.

    `group_name` concatenates the `dimensions` values with '/'. `subject` comes from `SUBJECTS` if
    `per_subject` is set, and is '' otherwise. `tables` maps existing tables to their columns.
    """

    dimensions: Sequence[str]
    per_subject: bool
    measures: Sequence[str]
    tables: Mapping[str, Sequence[str]]
    context: Sequence[Entry]


@dataclass(frozen=True)
class Answers:
    """Batch results: `questions` (one row per question) and answer `cells`, joinable on `answer_id`.

    Each question has a `status` and, if executed, its `sql_text`, number of `corrections` and
    `rows_cnt`. Each cell has a `group_name`, `measure`, `value` and, for rankings, an `answer_rank`.
    """

    questions: DataFrame
    cells: DataFrame


type Writer = Callable[[SqlRequest, Sequence[str]], str]


def write_sql(request: SqlRequest, errors: Sequence[str]) -> str:
    """Generate SQL that reads a context table with all required columns, or else aggregates the fact table."""
    dimension_exprs = ", ".join(
        f"coalesce(string({column}), '')" for column in request.dimensions
    )
    group_name = f"concat_ws('/', {dimension_exprs}) AS group_name"
    if not (errors or request.per_subject):
        for table in (entry.table_name for entry in request.context):
            if {*request.dimensions, *request.measures} <= set(
                request.tables.get(table, ())
            ):
                return f"SELECT '' AS subject, {group_name}, {', '.join(request.measures)} FROM {table}"
    measure_exprs = ", ".join(
        f"{MEASURES[name].on_fact} AS {name}" for name in request.measures
    )
    subject_join = f"{FACT.name} JOIN {SUBJECTS.name} USING (main_category_en)"
    source = (
        subject_join
        if request.per_subject
        else f"(SELECT '' AS subject, * FROM {FACT.name})"
    )
    return f"SELECT subject, {group_name}, {measure_exprs} FROM {source} GROUP BY subject, {', '.join(request.dimensions)}"


def _build_category_subjects(fact: DataFrame) -> DataFrame:
    tokenized = (
        fact.select("main_category_en")
        .distinct()
        .withColumn("words", words("main_category_en"))
    )
    word_positions = tokenized.select("*", F.posexplode("words").alias("start", "word"))
    lengths = F.sequence(F.lit(1), F.lit(MAX_SUBJECT_WORDS))
    ngrams = F.transform(
        lengths,
        lambda length: F.concat_ws(" ", F.slice("words", F.col("start") + 1, length)),
    )
    return word_positions.select(
        "main_category_en", F.explode(ngrams).alias("subject")
    ).distinct()


def _select_answer_cells(
    groups: DataFrame, intents: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Filter, rank and unpivot a statement's results into answer cells for each parsed intent."""
    measure_map = F.create_map(
        *(
            part
            for name in measures
            for part in (F.lit(name), F.col(name).cast("double"))
        )
    )
    groups = groups.select(
        "subject", "group_name", "products_cnt", measure_map.alias("figures")
    )
    candidates = lookup_join(
        groups, intents, ["subject"], "inner", spread_by="group_name"
    )
    candidates = materialize(
        candidates.filter(F.col("products_cnt") >= F.col("min_products"))
    )
    sort_value = F.try_element_at("figures", "order_by")
    descending = F.col("descending")
    sort_order = [
        F.when(descending, sort_value).desc_nulls_last(),
        F.when(~descending, sort_value).asc_nulls_last(),
        F.when(
            F.col("order_by") == _SIZE_TIEBREAK_MEASURE, F.col("products_cnt")
        ).desc(),
        "group_name",
    ]
    ranked = top_k_per_key(
        candidates.filter(descending.isNotNull()),
        ["answer_id"],
        sort_order,
        _MAX_RANKING_ROWS,
        "answer_rank",
    )
    selected = union_by_name(
        [
            ranked.filter(F.col("answer_rank") <= F.col("row_limit")),
            candidates.filter(descending.isNull()),
        ]
    )
    return selected.withColumn("measure", F.explode("measures")).select(
        "answer_id",
        "group_name",
        "answer_rank",
        "measure",
        F.try_element_at("figures", "measure").alias("value"),
    )


def _build_answer_sql(intent: Column, statement: Column) -> Column:
    """Build the SQL for one intent's rows. Subjects contain only letters, digits and spaces, so need no escaping."""
    direction = F.when(intent["descending"], "DESC").otherwise("ASC")
    tiebreakers = F.when(
        intent["order_by"] == _SIZE_TIEBREAK_MEASURE, "products_cnt DESC, group_name"
    ).otherwise("group_name")
    order_by_args = (
        " ORDER BY %s %s NULLS LAST, %s LIMIT %s",
        intent["order_by"],
        direction,
        tiebreakers,
        intent["row_limit"],
    )
    return F.format_string(
        "SELECT group_name, %s FROM (%s) WHERE subject = '%s' AND products_cnt >= %s%s",
        F.array_join(intent["measures"], ", "),
        statement,
        intent["subject"],
        intent["min_products"],
        F.when(
            intent["order_by"].isNotNull(), F.format_string(*order_by_args)
        ).otherwise(""),
    )


def _answer(
    warehouse: Warehouse, parsed: DataFrame, request: SqlRequest, writer: Writer
) -> tuple[str | None, int, DataFrame]:
    """Return the first successful statement (None if all retries fail), the correction count and the cells."""
    intents = materialize(parsed.select("answer_id", "reading.*").distinct())
    errors = []
    while len(errors) <= MAX_CORRECTIONS:
        statement = writer(request, tuple(errors))
        try:
            return (
                statement,
                len(errors),
                _select_answer_cells(
                    query_tables(warehouse, statement), intents, request.measures
                ),
            )
        except PySparkException as error:
            errors.append(str(error))
    logger.warning(
        "No statement ran for %s. The last error was: %s",
        request.dimensions,
        errors[-1],
    )
    return None, MAX_CORRECTIONS, create_empty_df(warehouse.spark, _CELLS_SCHEMA)


def answer_questions(
    warehouse: Warehouse,
    questions: DataFrame,
    entries: DataFrame,
    writer: Writer = write_sql,
) -> Answers:
    """Answer each distinct `question_id` from its `question_text`; an optional `embedding` aids context retrieval.

    The status is 'answered', 'no_data' (no matching products), 'not_a_query' (no grouped measure
    requested), 'not_understood' (unknown or ambiguous wording) or 'failed'. `writer` generates SQL from
    a request and the errors from previous attempts; a language model can replace the default.
    """
    spark = warehouse.spark
    lexicon = build_lexicon(entries)
    intent = F.col("reading")
    per_subject = intent["subject"] != ""
    shape = F.concat(
        F.array_join(intent["dimensions"], ","), per_subject.cast("string")
    )
    answer_id = F.when(intent.isNotNull(), F.xxhash64(F.to_json(intent)))
    parsed = materialize(parse_questions(questions, lexicon).distinct()).withColumns(
        {"shape": shape, "answer_id": answer_id}
    )
    valid_questions = parsed.filter(intent.isNotNull())
    requested_measures = valid_questions.withColumn(
        "measure", F.explode(intent["measures"])
    )
    # Safe to collect: the vocabulary bounds the number of query shapes.
    shapes = (
        requested_measures.groupBy("shape", intent["dimensions"], per_subject)
        .agg(F.collect_set("measure"))
        .collect()
    )

    if any(by_subject for _, _, by_subject, _ in shapes):
        warehouse[SUBJECTS].replace(_build_category_subjects(warehouse[FACT].read()))
    tables = {
        spec.name: tuple(spec.columns)
        for spec in (*ANALYST_TABLES, SUBJECTS)
        if warehouse[spec].exists()
    }
    context = retrieve_contexts(valid_questions, questions, entries, lexicon)
    requests = {
        name: SqlRequest(
            dimensions, by_subject, sorted(measures), tables, context[name]
        )
        for name, dimensions, by_subject, measures in shapes
    }
    tasks = (
        partial(_answer, warehouse, parsed.filter(shape == name), request, writer)
        for name, request in requests.items()
    )
    results = run_concurrently(spark, tasks)

    cells = materialize(
        union_by_name(
            [create_empty_df(spark, _CELLS_SCHEMA), *(df for _, _, df in results)]
        )
    )
    row_counts = (
        cells.filter(F.col("measure") == "products_cnt")
        .groupBy("answer_id")
        .agg(F.count("*").alias("rows_cnt"))
    )
    statement_rows = (
        (name, statement, corrections)
        for name, (statement, corrections, _) in zip(requests, results)
    )
    statements = create_local_df(
        spark, "shape string, statement string, corrections int", statement_rows
    )
    succeeded = F.col("statement").isNotNull()
    status = (
        F.when(~succeeded, "failed")
        .when(F.col("rows_cnt").isNull(), "no_data")
        .otherwise("answered")
    )
    outcomes = lookup_join(
        parsed, row_counts, ["answer_id"], "left", spread_by="question_id"
    )
    outcomes = outcomes.join(F.broadcast(statements), "shape", "left").select(
        "question_id",
        F.coalesce("declined", status).alias("status"),
        "answer_id",
        F.when(succeeded, _build_answer_sql(intent, F.col("statement"))).alias(
            "sql_text"
        ),
        "corrections",
        F.when(succeeded, F.zeroifnull("rows_cnt")).alias("rows_cnt"),
    )
    return Answers(outcomes, cells)


def answer_texts(
    warehouse: Warehouse,
    texts: Sequence[str],
    entries: DataFrame,
    writer: Writer = write_sql,
) -> Answers:
    """Run `answer_questions` on `texts`, assigning sequential `question_id` values starting at 1."""
    questions = create_local_df(
        warehouse.spark, "question_id int, question_text string", enumerate(texts, 1)
    )
    return answer_questions(warehouse, questions, entries, writer)
