"""The transform chain from the raw table to the marts.

Every stage reads what the one before it stored, and replaces whole tables. A run can therefore be
repeated, or resumed from the stage that failed, without leaving partial or doubled rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans import core
from larder.plans.catalog import (
    CURATED_TABLES,
    DIM_CATEGORY,
    DIM_NUTRISCORE,
    FACT,
    MERGED_UPDATES,
    MONTH_COLUMN,
    STAGING,
)
from larder.plans.marts import MARTS
from larder.plans.staging import store_staging
from larder.plans.warehouse import Warehouse
from larder.reports.business import STANDARD_REPORTS
from larder.runtime import run_concurrently, union_by_name

logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """A stage of the rebuild failed. The stages before it are stored; those after it didn't start."""

    def __init__(self, stage: str):
        super().__init__(f"The rebuild stopped in stage {stage!r}.")
        self.stage = stage


def _build_staging(warehouse: Warehouse) -> None:
    store_staging(warehouse[STAGING], warehouse.read_raw())


def _build_core(warehouse: Warehouse) -> None:
    def build_fact() -> None:
        staging = warehouse[STAGING].read()
        if warehouse[MERGED_UPDATES].exists():
            logger.warning(
                "Merged deliveries return with the next merge, fact stream or `replay_deliveries`."
            )
        categories = warehouse.replace_table(
            DIM_CATEGORY, core.dim_main_category(staging)
        )
        warehouse[FACT].replace(
            core.build_clustered_fact(staging, categories), is_clustered=True
        )

    build_grades = partial(
        warehouse[DIM_NUTRISCORE].replace, core.dim_nutriscore(warehouse.spark)
    )
    run_concurrently(warehouse.spark, [build_fact, build_grades])


def _build_marts(warehouse: Warehouse) -> None:
    fact = warehouse[FACT].read()
    run_concurrently(
        warehouse.spark,
        (partial(warehouse[mart.table].replace, mart.build(fact)) for mart in MARTS),
    )


def _write_reports(warehouse: Warehouse) -> None:
    def write(name: str, rows: DataFrame) -> None:
        with warehouse.output(name).writing() as version:
            rows.write.csv(version.path, header=True, escape='"')

    writes = (
        partial(write, report.__name__, report(warehouse[table].read()))
        for report, table in STANDARD_REPORTS
    )
    run_concurrently(warehouse.spark, writes)


STAGES = {
    "schemas": Warehouse.create_layers,
    "raw": Warehouse.register_raw,
    "staging": _build_staging,
    "core": _build_core,
    "marts": _build_marts,
    "reports": _write_reports,
}


def rebuild_warehouse(
    warehouse: Warehouse, stages: Sequence[str] = tuple(STAGES)
) -> None:
    """Run the named stages in the chain's order, and stop at the first that fails."""
    unknown = [stage for stage in stages if stage not in STAGES]
    if unknown:
        raise ValueError(
            f"Unknown stages {', '.join(unknown)}; choose from {', '.join(STAGES)}."
        )
    for stage, run in STAGES.items():
        if stage in stages:
            logger.info(
                "Dataset %s, mode %s: stage %s",
                warehouse.dataset,
                warehouse.mode,
                stage,
            )
            try:
                run(warehouse)
            except Exception as error:
                raise StageFailed(stage) from error


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Each stored table's rows, its month partitions, and how many upstream rows its counts cover."""

    def describe(name: str, rows: DataFrame) -> DataFrame:
        measures = [F.lit(name).alias("table_name"), F.count("*").alias("row_cnt")]
        if MONTH_COLUMN in rows.columns:
            measures.append(F.count_distinct(MONTH_COLUMN).alias("month_cnt"))
        for count in {"source_rows", "products_cnt"}.intersection(rows.columns):
            measures.append(F.zeroifnull(F.sum(count)).alias("covered_rows"))
        return rows.agg(*measures)

    tables = {"raw_products": warehouse.read_raw()} | {
        spec.name: warehouse[spec].read() for spec in CURATED_TABLES
    }
    return union_by_name(describe(name, rows) for name, rows in tables.items())
