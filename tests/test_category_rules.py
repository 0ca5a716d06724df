"""Tests for the decision list when its rule set is too large to broadcast. All products are synthetic."""

from __future__ import annotations

from larder.models import texts
from larder.operators import joins
from larder.plans.core import current_products
from larder.runtime import materialize
from tests.builders import make_record, make_staging_df, collect_sorted


def test_only_rare_features_are_joined_and_still_determine_predictions(
    spark, monkeypatch
):
    # Brand is the only feature that predicts the category. Each brand has four products, one of which is held out.
    ingredients = " ".join(
        first + second for first in "abcdefg" for second in "hijklmn"
    )
    rows = [
        make_record(
            f"{n}{last_digit}",
            brands=f"Brand {n}",
            main_category_en=f"Kind {n % 7}",
            ingredients_text=ingredients,
        )
        for n in range(50)
        for last_digit in "1235"
    ]
    products_df = materialize(current_products(make_staging_df(spark, *rows)))
    join_input_counts = []

    def spy_lookup_join(left, lookup, keys, *args, **kwargs):
        if keys == ["clue"]:
            join_input_counts.append(left.count())
        return joins.lookup_join(left, lookup, keys, *args, **kwargs)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(texts, "BROADCAST_RULES", 100, raising=False)
    monkeypatch.setattr(texts, "lookup_join", spy_lookup_join)
    predictions = collect_sorted(texts.predict_main_category(products_df))
    assert len(predictions) == len(rows) and all(
        label == predicted for *_, label, predicted in predictions
    )
    assert join_input_counts == [len(rows)]
