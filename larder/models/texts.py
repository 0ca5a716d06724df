"""Predict NOVA processing groups and categories from product text."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import words
from larder.models.training import IS_TRAIN, fit_and_predict, split_products
from larder.operators.joins import lookup_join
from larder.operators.ranking import add_surrogate_key
from larder.runtime import materialize
from larder.schemas import UNKNOWN_LABEL

# Maximum number of rules to broadcast, covering the most frequent features. Does not affect predictions.
BROADCAST_RULES = 500_000

_NUM_HASH_FEATURES = 1 << 14
_MAX_PHRASE_WORDS = 6
# Every product has this feature, so one with no other known feature falls back to the most frequent category.
_BIAS_FEATURE = 0
_PROFILE_NUTRIENTS = ("fat_100g", "carbohydrates_100g", "sugars_100g", "proteins_100g")


def predict_nova_group(products: DataFrame) -> DataFrame:
    """Return a `predicted_nova_group` for each product with ingredients, using logistic regression on hashed tokens."""
    ingredients = words("ingredients_text")
    metadata = F.array(
        F.format_string(
            "additives=%s",
            F.when(F.col("additives_n") > 8, 8).otherwise(F.col("additives_n")),
        ),
        F.format_string("length=%s", F.floor(F.sqrt(F.size(ingredients)) * 2)),
        F.format_string(
            "kind=%s", F.lower(F.substring_index("main_category_en", " ", -1))
        ),
    )
    dataset = split_products(
        products.filter(F.col("ingredients_text").isNotNull()),
        F.col("nova_group").isNotNull(),
    )
    tokens = dataset.select(
        "product_code",
        "split",
        "nova_group",
        F.concat(ingredients, metadata).alias("clues"),
    )
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    examples = materialize(hashing_tf.transform(tokens).drop("clues"))
    classifier = LogisticRegression(maxIter=15, regParam=0.01)
    return fit_and_predict(
        examples, "nova_group", classifier, "predicted_nova_group"
    ).drop("features")


def _phrases(name: Column) -> Column:
    def hash_ngrams_at(_: Column, index: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.size(name) - index, F.lit(_MAX_PHRASE_WORDS))
        )
        return F.transform(
            lengths,
            lambda length: F.xxhash64(F.lit("name"), F.slice(name, index + 1, length)),
        )

    return F.flatten(F.transform(name, hash_ngrams_at))


def _extract_category_features(products: DataFrame) -> DataFrame:
    """Hash each product's name n-grams, ingredient tokens, brand and binned nutrient profile into `clues`."""
    ingredients = F.transform(
        words("ingredients_text"), lambda word: F.xxhash64(F.lit("ingredient"), word)
    )
    profile = (
        F.coalesce(F.rint(F.sqrt(name)), F.lit(-1.0)) for name in _PROFILE_NUTRIENTS
    )
    scalars = F.array(
        F.xxhash64(F.lit("brand"), F.lower("brand_name")),
        F.xxhash64(*profile),
        F.lit(_BIAS_FEATURE),
    )
    features = F.array_distinct(F.concat(_phrases(F.col("name")), ingredients, scalars))
    tokenized = products.withColumn("name", words("product_name"))
    return tokenized.select(
        "product_code", "split", "main_category_en", features.alias("clues")
    )


def _apply_best_rule(
    features: DataFrame, rules: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Assign each product the category of the highest-ranked rule that matches one of its features.

    Frequent features are resolved by a broadcast join, so only rare ones are shuffled. Rules are
    compared by rank, because taking the max of a struct would make Spark sort all feature rows.
    """
    ranks = add_surrogate_key(rules.select("rule").distinct(), ["rule"], "rank")
    is_frequent = (
        F.col("seen") > (rules.agg(F.sum("seen")).first()[0] or 0) / BROADCAST_RULES
    )
    frequent, rare = (
        materialize(
            lookup_join(
                rules.filter(cond), ranks, ["rule"], "inner", spread_by="clue"
            ).select("clue", "rank")
        )
        for cond in (is_frequent, ~is_frequent)
    )
    joined = features.join(F.broadcast(frequent), "clue", "left")
    rare_hits = lookup_join(
        joined.filter("rank IS NULL").drop("rank"),
        rare,
        ["clue"],
        "inner",
        spread_by=key_cols[0],
    )
    best = (
        joined.unionByName(rare_hits)
        .groupBy(*key_cols)
        .agg(F.max("rank").alias("rank"))
    )
    labels = ranks.select("rank", F.col("rule.category").alias("predicted_category"))
    return lookup_join(best, labels, ["rank"], "left", spread_by=key_cols[0]).select(
        *key_cols, "predicted_category"
    )


def predict_main_category(products: DataFrame) -> DataFrame:
    """Return a `predicted_category` for each product, using a decision list (Yarowsky, 1994).

    Each feature maps to the category it co-occurs with most often, and a product takes the category
    of its highest-confidence feature. The model is a table, so it scales to thousands of categories,
    where a weight matrix would be too large to broadcast.
    """
    key_cols = ["product_code", "split", "main_category_en"]
    df = materialize(
        _extract_category_features(
            split_products(products, F.col("main_category_en") != UNKNOWN_LABEL)
        )
    )
    features = df.select(*key_cols, F.explode("clues").alias("clue"))
    support = F.sum("count")
    # Smooth the denominator by one so that rare features are not overconfident.
    confidence = F.max("count") / (support + 1)
    category = F.max(F.struct("count", "main_category_en"))["main_category_en"]
    rules = materialize(
        features.filter(IS_TRAIN)
        .groupBy("clue", "main_category_en")
        .count()
        .groupBy("clue")
        .agg(
            F.struct(confidence, category.alias("category")).alias("rule"),
            support.alias("seen"),
        )
        .filter((F.col("seen") > 1) | (F.col("clue") == _BIAS_FEATURE))
    )
    return _apply_best_rule(features, rules, key_cols)
