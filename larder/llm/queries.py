"""Corpus queries with production settings. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import held_out, read_table
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.mixing import cycling_weights, plan_mix
from larder.llm.neighbours import build_index
from larder.llm.packing import Layout, pack_documents
from larder.llm.personal_data import IDENTIFIER_KINDS
from larder.llm.quality_classifier import fit_quality_classifier
from larder.llm.quality_rules import learn_quality_rules
from larder.llm.rows import repeat_rows
from larder.llm.sanitisation import sanitise
from larder.llm.suffix_tree import fit_suffix_tree
from larder.llm.token_counts import count_tokens
from larder.llm.tokenizer import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
LAYOUT = Layout(capacity=2048, end_id=1)
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings, k=10).search(
        embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the quality filter, and the learned rule that flags it."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    output_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
    return docs.select("doc_id", F.inline(F.array(rules.verdict("text")))).select(
        "doc_id", *output_cols
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "cost",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into cost-balanced training sequences and return the position of each piece."""
    return checksum_pieces(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            get_tokenizer_path(TOKENIZER),
            LAYOUT,
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood under a suffix tree trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_suffix_tree(docs.filter(~held_out("doc_id", 10)))
    return model.score(docs).select(
        "doc_id",
        held_out("doc_id", 10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similar documents."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and all spans replaced by sanitisation."""
    spans = F.col("spans")
    counts = (
        (F.size(spans) - F.size(F.array_remove(spans["kind"], kind)))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    )
    identifiers = F.filter(spans, lambda span: span["kind"].isin(*IDENTIFIER_KINDS))
    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(identifiers), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2, 1."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return repeat_rows(plan, "rows").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the training sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > LAYOUT.capacity).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = fit_quality_classifier(docs, labels.filter(~held_out("doc_id", 5))).score(
        docs
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", predicted, "weakest"
    )
