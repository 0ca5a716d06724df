"""The assistant's built-in lexicon: lowercase, punctuation-free phrases and their meanings."""

from __future__ import annotations

from typing import NamedTuple

from larder.reports.business import (
    MIN_BRAND_PRODUCTS,
    MIN_CATEGORY_PRODUCTS,
    MIN_COUNTRY_PRODUCTS,
)


class Dimension(NamedTuple):
    """A grouping column's phrases and the minimum product count for a group to be ranked."""

    phrases: str
    min_products: int = 0


class Measure(NamedTuple):
    """A measure's phrases, SQL aggregate over the fact table, and companion measures (a ranking shows one)."""

    phrases: str
    on_fact: str
    companions: tuple[str, ...] = ()


class Meaning(NamedTuple):
    """The parsed meaning of a phrase. `hint` is 'products', 'large', or '' for none, as with stop words."""

    dimension: str | None = None
    measure: str | None = None
    descending: bool | None = None
    hint: str = ""


type Lexicon = dict[str, Meaning]


def _finite_mean(column: str) -> str:
    return f"avg({column}) FILTER (WHERE abs({column}) < double('Infinity'))"


DIMENSIONS = {
    "main_category_en": Dimension(
        "category, categories, main category, main categories", MIN_CATEGORY_PRODUCTS
    ),
    "brand_name": Dimension("brand, brands", MIN_BRAND_PRODUCTS),
    "primary_country_en": Dimension("country, countries", MIN_COUNTRY_PRODUCTS),
    "last_modified_month": Dimension("month, months"),
    "nutriscore_grade": Dimension(
        "grade, grades, nutrition grade, nutrition grades, nutri score, nutriscore"
    ),
    "nova_group": Dimension(
        "processing level, processing levels, nova, nova group, nova groups"
    ),
}

MEASURES = {
    "products_cnt": Measure(
        "size, product count, number of products",
        "count(*)",
        ("distinct_brands_cnt", "categories_cnt"),
    ),
    "pct_of_products": Measure(
        "spread over, spread across, distribution, distributed over, distributed across",
        "100e0 * count(*) / sum(count(*)) OVER (PARTITION BY subject)",
    ),
    "distinct_brands_cnt": Measure(
        "number of brands, how many brands", "count(DISTINCT brand_name)"
    ),
    "categories_cnt": Measure(
        "number of categories, how many categories", "count(DISTINCT main_category_en)"
    ),
    "pct_nutriscore_ab": Measure(
        "quality, a b share, a b grade share, nutri score a b share, share of all products graded a or b",
        "avg(double(nutriscore_grade IN ('A', 'B')))",
        ("avg_nutriscore_score", "avg_nova_group"),
    ),
    "avg_nutriscore_score": Measure("nutrition score", "avg(nutriscore_score)"),
    "avg_nova_group": Measure(
        "average processing level, mean processing level", "avg(nova_group)"
    ),
    "avg_energy_kcal_100g": Measure("energy, calories, kcal", "avg(energy_kcal_100g)"),
    "avg_sugars_100g": Measure(
        "sugar, sugars", "avg(sugars_100g)", ("avg_energy_kcal_100g",)
    ),
    "avg_salt_100g": Measure("salt", "avg(salt_100g)"),
    "avg_sodium_100g": Measure("sodium", _finite_mean("sodium_100g")),
    "avg_fat_100g": Measure("fat", _finite_mean("fat_100g")),
    "avg_saturated_fat_100g": Measure(
        "saturated fat", _finite_mean("saturated_fat_100g")
    ),
    "avg_carbohydrates_100g": Measure(
        "carbohydrates, carbs", _finite_mean("carbohydrates_100g")
    ),
    "avg_fiber_100g": Measure("fibre, fiber", _finite_mean("fiber_100g")),
    "avg_proteins_100g": Measure("protein, proteins", _finite_mean("proteins_100g")),
    "avg_additives_n": Measure("additives, additive count", "avg(additives_n)"),
    "avg_unique_scans_n": Measure("scans, scan count", "avg(unique_scans_n)"),
}

_OTHER_PHRASES = {
    Meaning(descending=True): "most, highest, top",
    Meaning(descending=False): "least, fewest, lowest, bottom",
    Meaning(measure="products_cnt", descending=True): "largest, biggest, most products",
    Meaning(measure="products_cnt", descending=False): "smallest, fewest products",
    Meaning(measure="pct_nutriscore_ab", descending=True): "healthiest, best",
    Meaning(
        measure="pct_nutriscore_ab", descending=False
    ): "least healthy, unhealthiest, worst",
    Meaning(measure="avg_sugars_100g", descending=True): "sugariest, sweetest",
    Meaning(measure="avg_salt_100g", descending=True): "saltiest",
    Meaning(hint="products"): "product, products, how many products",
    Meaning(hint="large"): "large, big, sizeable",
    Meaning(): (
        "can i see, give me, i need, tell me, quick one, show, list, me, please, which, what, how, is, are, do, does, "
        "the, s, of, in, per, by, for, and, each, every, all, average, mean, content, profile, overall, global, "
        "current, curated, catalog, set, relate to, relates to, "
        "with the, has the, have the, hold the, offer the, contain the"
    ),
}


def build_default_lexicon() -> Lexicon:
    """Map each built-in phrase to its meaning."""
    phrases_by_meaning = {
        Meaning(dimension=name): dimension.phrases
        for name, dimension in DIMENSIONS.items()
    }
    phrases_by_meaning |= {
        Meaning(measure=name): measure.phrases for name, measure in MEASURES.items()
    } | _OTHER_PHRASES
    return {
        phrase: meaning
        for meaning, phrases in phrases_by_meaning.items()
        for phrase in phrases.split(", ")
    }
