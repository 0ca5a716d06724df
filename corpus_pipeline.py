"""Build training sequences from raw documents: filter, deduplicate, sanitise, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its result
is checkpointed before the next stage starts, so executor loss never recomputes a completed stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import read_table
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.mixing import apply_mix, cycling_weights, plan_mix
from larder.llm.packing import pack_documents
from larder.llm.quality_rules import learn_quality_rules
from larder.llm.queries import LAYOUT, SOURCE_WEIGHTS, TOKENIZER
from larder.llm.sanitisation import sanitise
from larder.llm.tokenizer import get_tokenizer_path
from larder.runtime import write_and_read


def drop_junk(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules learned from `labels`. Null and empty texts are dropped."""
    return learn_quality_rules(docs, read_table(spark, input_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near-duplicates and repeated rows, keeping the lowest id in each group.

    Texts without words never match and are retained, as are rows without an id.
    """
    return JaccardJoin(docs).deduplicated()


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Mask identifiers and sensitive terms in every row and recompute `n_chars`. Nulls are preserved."""
    return sanitise(docs, spans=None).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Null counts as a source."""
    return apply_mix(docs, plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning segments with token ids and their checksum.

    Each copy of a document is packed separately. A null or empty text yields only the end token id.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), LAYOUT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared checkpoint directory.

    Extra columns are passed through until packing. An empty input table produces no segments.
    """
    docs = read_table(spark, input_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, input_dir))
    return docs
