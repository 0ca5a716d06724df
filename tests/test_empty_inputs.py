"""Jobs that inspect their input before building a query plan also handle empty input."""

from __future__ import annotations

import pytest

from larder.analysis import queries as analysis
from larder.assistant import queries as assistant
from larder.models import queries as models
from larder.plans import queries as plans
from larder.sources.inputs import INPUT_SCHEMAS
from tests.builders import write_input


@pytest.mark.parametrize(
    "job",
    [
        plans.dump_head_sample,
        plans.fact_products_current,
        analysis.approx_frequent_values,
        analysis.category_ancestors,
        analysis.brand_families,
        analysis.healthier_alternatives,
        assistant.embed_assistant_texts,
        assistant.retrieve_columns,
        assistant.retrieve_past_questions,
        models.nutrient_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for table in INPUT_SCHEMAS:
        write_input(tmp_path, table, [])
    assert job(spark, str(tmp_path)).collect() == []
