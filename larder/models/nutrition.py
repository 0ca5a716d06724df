"""Predict Nutri-Score grades and sugar content from a product's reported nutrients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.models.training import IS_TRAIN, fit_and_predict, split_products
from larder.operators.joins import lookup_join
from larder.runtime import materialize
from larder.schemas import GRADES, NUTRIENT_COLUMNS

# Pure fat has about 900 kcal per 100 g; higher values indicate a unit error.
_MAX_KCAL = 950


def _plausible_or_null(nutrient: str) -> Column:
    """Return the nutrient's value, or null if it is outside the plausible range."""
    return F.when(
        F.col(nutrient).between(
            0, _MAX_KCAL if nutrient == "energy_kcal_100g" else 100
        ),
        F.col(nutrient),
    )


def _prepare_dataset(
    products: DataFrame, label_col: str, is_labelled: Column, nutrients: Sequence[str]
) -> DataFrame:
    cleaned_cols = (_plausible_or_null(name).alias(name) for name in nutrients)
    return materialize(
        split_products(products, is_labelled).select(
            "product_code", "split", label_col, "main_category_en", *cleaned_cols
        )
    )


def _with_category_means(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add `usual_<name>`: each expression's training mean per category, falling back to its global training mean."""
    mean_exprs = [F.avg(expr).alias(f"usual_{name}") for name, expr in exprs.items()]
    category_means = materialize(
        df.filter(IS_TRAIN).rollup("main_category_en").agg(*mean_exprs)
    )
    global_means = category_means.filter(F.col("main_category_en").isNull()).first()
    defaults = {
        name: (global_means and global_means[name]) or 0.0
        for name in category_means.columns[1:]
    }
    return lookup_join(
        df, category_means, ["main_category_en"], "left", spread_by="product_code"
    ).fillna(defaults)


def _impute_nutrient(nutrient: str) -> Column:
    return F.coalesce(nutrient, f"usual_{nutrient}")


def predict_nutriscore_grade(products: DataFrame) -> DataFrame:
    """Return a `predicted_grade` for every product using logistic regression.

    Missing nutrients are imputed with the category mean. Square-root features let the model
    approximate Nutri-Score points, which saturate at large amounts.
    """
    dataset = _prepare_dataset(
        products,
        "nutriscore_grade",
        F.col("nutriscore_grade").isin(*GRADES),
        NUTRIENT_COLUMNS,
    )
    dataset = _with_category_means(
        dataset, {name: F.col(name) for name in NUTRIENT_COLUMNS}
    )
    imputed_cols = [_impute_nutrient(name) for name in NUTRIENT_COLUMNS]
    features = array_to_vector(F.array(*imputed_cols, *map(F.sqrt, imputed_cols)))
    examples = dataset.select(
        "product_code", "split", "nutriscore_grade", features.alias("features")
    )
    return fit_and_predict(
        examples, "nutriscore_grade", LogisticRegression(maxIter=25), "predicted_grade"
    ).drop("features")


def impute_sugars(products: DataFrame) -> DataFrame:
    """Return a `predicted_sugars_100g` from 0 to 100 for every product using single-pass linear regression.

    The main feature is the product's carbohydrates times its category's mean sugar-to-carbohydrate ratio.
    """
    other_nutrients = [name for name in NUTRIENT_COLUMNS if name != "sugars_100g"]
    dataset = _prepare_dataset(
        products, "sugars_100g", F.col("sugars_100g").isNotNull(), other_nutrients
    )
    output_cols = ["product_code", "split", "sugars_100g"]
    if dataset.filter(IS_TRAIN).isEmpty():
        return dataset.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_sugars_100g")
        )

    sugar_ratio = F.try_divide("sugars_100g", "carbohydrates_100g")
    exprs_to_average = {name: F.col(name) for name in NUTRIENT_COLUMNS} | {
        "share": F.when(sugar_ratio <= 1, sugar_ratio)
    }
    expected_sugars = F.col("usual_share") * _impute_nutrient("carbohydrates_100g")
    features = array_to_vector(
        F.array(
            expected_sugars,
            "usual_sugars_100g",
            *map(_impute_nutrient, other_nutrients),
        )
    )
    examples = _with_category_means(dataset, exprs_to_average).withColumn(
        "features", features
    )
    model = LinearRegression(
        labelCol="sugars_100g", solver="normal", regParam=1e-3
    ).fit(examples.filter(IS_TRAIN))
    clipped_prediction = F.greatest(
        F.lit(0.0), F.least("prediction", "carbohydrates_100g", F.lit(100.0))
    )
    return model.transform(examples).select(
        *output_cols, clipped_prediction.alias("predicted_sugars_100g")
    )
