"""Read and sample the corpus tables, which are stored alongside the warehouse input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.runtime import materialize
from larder.sources.inputs import input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table listed in `CORPUS_SCHEMAS`, preserving any extra columns or wider types."""
    if table not in CORPUS_SCHEMAS:
        raise ValueError(
            f"{table!r} is not one of the corpus tables: {', '.join(CORPUS_SCHEMAS)}."
        )
    return spark.read.parquet(input_path(input_dir, table))


def held_out(id_col: Column | str, n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out. Only the id is used, so other tools can reproduce the split."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return (F.crc32(id_col.cast("string").cast("binary")) % n_folds).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most `max_rows` labelled documents, returning `doc_id`, `text` and the boolean `good`.

    Sampling uses a hash of the id, so it is deterministic. Null labels and labels without a matching
    document are dropped. Duplicate ids are resolved by taking the minimum label and the minimum text.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_labels = labels.groupBy(F.col(id_col).alias("doc_id")).agg(
        F.min(F.col(label_col).cast("boolean")).alias("good")
    )
    matched_labels = doc_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # Repartition explicitly: Spark would use few tasks for so few rows, but computing text features is slow.
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    texts = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
    )
    return texts.repartition(n_partitions, "doc_id")
