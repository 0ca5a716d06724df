"""Build the assistant's search index and generate its embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import blank_to_null, words
from larder.functions.vectors import DIMENSIONS, embedding_status, vector_norm
from larder.plans.warehouse import Warehouse
from larder.runtime import create_local_df, materialize
from larder.schemas import to_ddl
from larder.sources.tables import TableSpec

Encoder = Callable[[list[str]], np.ndarray]

SEARCH_INDEX = TableSpec(
    "assistant_index",
    "marts",
    {
        "origin": "string",
        "item_id": "bigint",
        "collection": "string",
        "item_text": "string",
        "embedding": "array<float>",
    },
    "The schema descriptions, SQL examples, instructions and past questions that the assistant can search.",
)

WORD_WEIGHTS = TableSpec(
    "assistant_word_weights",
    "marts",
    {"slot": "int", "weight": "double"},
    "How much each place of a word embedding weighs. Texts are comparable only under the same weights.",
)


def build_index_items(entries: DataFrame, questions: DataFrame) -> DataFrame:
    """Union entries (one collection per kind) with deduplicated questions (the 'past_question' collection)."""
    return entries.selectExpr(
        "'entry' AS origin",
        "entry_id AS item_id",
        "entry_kind AS collection",
        "entry_text AS item_text",
        "embedding",
    ).union(
        questions.dropDuplicates(["question_id"]).selectExpr(
            "'question'", "question_id", "'past_question'", "question_text", "embedding"
        )
    )


def rebuild_index(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Overwrite the search index with items that have valid embeddings, and return every item's `status`."""
    with_stats = items.withColumns(
        {
            "dimensions": F.array_size("embedding"),
            "vector_norm": vector_norm("embedding"),
        }
    )
    with_status = materialize(with_stats).withColumn(
        "status", embedding_status(F.col("dimensions"), F.col("vector_norm"))
    )
    is_indexed = F.col("status") == "indexed"
    warehouse[SEARCH_INDEX].replace(
        with_status.where(is_indexed).select(*SEARCH_INDEX.columns)
    )
    norm = F.when(is_indexed, F.col("vector_norm")).alias("vector_norm")
    return with_status.select(
        "origin", "item_id", "collection", "status", "dimensions", norm
    )


def embed_with_hashed_words(
    warehouse: Warehouse, items: DataFrame, refit: bool = False
) -> DataFrame:
    """Set `embedding` to a hashed, binary TF-IDF vector of each item's full `item_text`.

    No language model is required. Texts that share rare words get similar vectors, and texts without
    words get null. IDF weights are fitted on the first batch and persisted so that later embeddings share
    the same vector space. After `refit`, all existing embeddings must be recomputed.
    """
    tokenised = materialize(
        items.drop("embedding").withColumn("words", words("item_text"))
    )
    if tokenised.isEmpty():
        return tokenised.withColumn("embedding", F.lit(None).cast("array<float>")).drop(
            "words"
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=DIMENSIONS, binary=True
    )
    weights_table = warehouse[WORD_WEIGHTS]
    if refit or not weights_table.exists():
        # Add an empty document so that a word present in every item still has a non-zero IDF.
        smoothed_corpus = tokenised.select("words").union(
            warehouse.spark.sql("SELECT array()")
        )
        idf_weights = (
            IDF(inputCol="present")
            .fit(hashing_tf.transform(smoothed_corpus))
            .idf.toArray()
            .tolist()
        )
        weights_table.replace(
            create_local_df(
                warehouse.spark, to_ddl(WORD_WEIGHTS.columns), enumerate(idf_weights)
            ).coalesce(1)
        )
    weights = [weight for _, weight in sorted(weights_table.read().take(DIMENSIONS))]
    idf_scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="weighted"
    )
    normalised = Normalizer(inputCol="weighted", outputCol="unit").transform(
        idf_scaler.transform(hashing_tf.transform(tokenised))
    )
    embedding = F.when(F.size("words") > 0, vector_to_array(F.col("unit"), "float32"))
    return normalised.withColumn("embedding", embedding).drop(
        "words", "present", "weighted", "unit"
    )


def embed_with_model(
    items: DataFrame, load_encoder: Callable[[], Encoder], batch_size: int = 50
) -> DataFrame:
    """Compute each item's `embedding` with a caller-supplied model. Blank texts get null.

    Each task calls `load_encoder` once. The returned encoder must map up to `batch_size` texts to a
    matrix with `DIMENSIONS` columns.
    """

    @F.pandas_udf("array<float>")
    def embed(text_batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder()
        for texts in text_batches:
            unique_texts = texts.dropna().unique().tolist()
            vectors = {}
            for start in range(0, len(unique_texts), batch_size):
                batch = unique_texts[start : start + batch_size]
                vectors.update(
                    zip(
                        batch,
                        np.asarray(encode(batch), np.float32).reshape(
                            len(batch), DIMENSIONS
                        ),
                    )
                )
            yield texts.map(vectors.get)

    return items.withColumn("embedding", embed(blank_to_null("item_text")))
