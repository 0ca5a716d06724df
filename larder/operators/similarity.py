"""Exact top-k retrieval by cosine similarity, for any number of queries against a corpus.

Both DataFrames have an `embedding` column, and rows with an invalid embedding match nothing. Each task
scores by matrix multiplication and keeps only the top matches, so the cross join is never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from larder.functions.vectors import (
    to_millionths,
    normalise_rows,
    extract_valid_vectors,
)
from larder.operators.joins import fits_broadcast, sharded_cogroup
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize

CORPUS_ROWS_PER_TASK = 8192

_QUERIES_PER_SHARD = 16_384
_QUERIES_PER_BATCH = 512
_NO_MATCH = -2_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for retrieving each query's `k` most similar corpus rows at or above `threshold`.

    Similarities are rounded to six decimals, and ties are broken by `corpus_id` ascending. If `per` is set,
    `k` applies to each value of that corpus column. If `within` is set, it names a column on both sides:
    the query's column is an array of the corpus values that the query is allowed to match.
    """

    query_id: str
    corpus_id: str
    k: int
    threshold: float = -1.0
    per: str | None = None
    within: str | None = None


class _Index:
    """A task-local, in-memory search index over a corpus or one of its partitions."""

    def __init__(self, corpus: pa.Table, config: SearchConfig):
        corpus = corpus.sort_by(config.corpus_id)
        valid_indices, matrix = extract_valid_vectors(
            corpus["embedding"].combine_chunks()
        )
        self.search = config
        self.units = normalise_rows(matrix)
        self.columns = {
            name: corpus[name].combine_chunks().take(valid_indices)
            for name in corpus.column_names
            if name != "embedding"
        }
        group_ids = (
            self._encoded(config.per).indices.to_numpy()
            if config.per
            else np.zeros(len(valid_indices))
        )
        self.sections = [
            np.flatnonzero(group_ids == group_id) for group_id in np.unique(group_ids)
        ] or [np.arange(0)]

    def _encoded(self, name: str) -> pa.DictionaryArray:
        return self.columns[name].dictionary_encode(null_encoding="encode")

    def _allowed(self, allowed_values: pa.ListArray) -> np.ndarray:
        scopes = self._encoded(self.search.within)
        mask = np.zeros((len(allowed_values), len(scopes.dictionary) + 1), bool)
        scope_indices = pc.index_in(
            allowed_values.flatten(), scopes.dictionary, skip_nulls=True
        ).fill_null(-1)
        mask[
            pc.list_parent_indices(allowed_values).to_numpy(), scope_indices.to_numpy()
        ] = True
        return mask[:, scopes.indices.to_numpy()]

    def _best(self, scores: np.ndarray, group_indices: np.ndarray) -> np.ndarray:
        sort_keys = group_indices - scores[:, group_indices] * len(self.units)
        if len(group_indices) > self.search.k:
            sort_keys = np.partition(sort_keys, self.search.k, axis=1)[
                :, : self.search.k
            ]
        return np.sort(sort_keys, axis=1) % max(len(self.units), 1)

    def matches(self, queries: pa.RecordBatch) -> pa.ListArray:
        """Return each query's matches as a list of structs: corpus columns, `match_rank` and `similarity`."""
        valid_indices, matrix = extract_valid_vectors(queries["embedding"])
        scores = to_millionths(normalise_rows(matrix) @ self.units.T)
        if self.search.within:
            scores[~self._allowed(queries[self.search.within].take(valid_indices))] = (
                _NO_MATCH
            )
        top_per_group = [
            self._best(scores, group_indices) for group_indices in self.sections
        ]
        corpus_indices = np.hstack(top_per_group)
        ranks = np.hstack(
            [np.arange(top.shape[1], dtype=np.int32) + 1 for top in top_per_group]
        )
        similarities = np.take_along_axis(scores, corpus_indices, axis=1) / 1e6
        query_indices, match_indices = np.nonzero(
            similarities >= max(self.search.threshold, -1)
        )
        fields = {
            name: column.take(corpus_indices[query_indices, match_indices])
            for name, column in self.columns.items()
        }
        fields |= {
            "match_rank": pa.array(ranks[match_indices]),
            "similarity": pa.array(similarities[query_indices, match_indices]),
        }
        offsets = np.searchsorted(
            valid_indices[query_indices], np.arange(len(queries) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )


def _match_batches(
    queries: pa.Table, index: _Index, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in queries.to_batches(_QUERIES_PER_BATCH):
        yield batch.append_column("matches", index.matches(batch)).select(
            schema.names
        ).cast(schema)


def _result_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    match_type = (
        StructType(list(corpus.drop("embedding").schema))
        .add("match_rank", "integer")
        .add("similarity", "double")
    )
    return (
        StructType(list(queries.schema))
        .add("matches", ArrayType(match_type))
        .toNullable()
    )


def _match_broadcast(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig, kept: list[str]
) -> DataFrame:
    """Search a small corpus by broadcasting it, which avoids shuffling embeddings."""
    broadcast_corpus = queries.sparkSession.sparkContext.broadcast(corpus.toArrow())
    schema = _result_schema(queries.select(kept), corpus)
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(broadcast_corpus.value, config)
        for batch in batches:
            yield from _match_batches(pa.table(batch), index, arrow_schema)

    return queries.mapInArrow(match_partition, schema)


def _match_partitioned(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig, kept: list[str]
) -> DataFrame:
    """Hash-partition a large corpus, search each partition independently, and merge the top-k results."""
    queries = materialize(queries.dropDuplicates([config.query_id]))
    num_partitions = max(1, math.ceil(corpus.count() / CORPUS_ROWS_PER_TASK))
    schema = _result_schema(queries.select(config.query_id), corpus)
    arrow_schema = to_arrow_schema(schema)

    def match_shard(query_shard: pa.Table, corpus_partition: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _match_batches(
                query_shard,
                _Index(corpus_partition.drop_columns("_part"), config),
                arrow_schema,
            )
        )

    partition_matches = sharded_cogroup(
        queries.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        ),
        corpus.withColumn(
            "_part", F.pmod(F.hash(config.corpus_id), F.lit(num_partitions))
        ),
        ["_part"],
        match_shard,
        schema,
        spread_by=config.query_id,
        shard_rows=_QUERIES_PER_SHARD,
    ).select(config.query_id, F.inline("matches"))
    keys = [config.query_id, config.per] if config.per else [config.query_id]
    top_matches = top_k_per_key(
        partition_matches,
        keys,
        [F.desc("similarity"), config.corpus_id],
        config.k,
        "match_rank",
    )
    matches_per_query = top_matches.groupBy(config.query_id).agg(
        F.collect_list(F.struct(*top_matches.columns[1:])).alias("matches")
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return queries.join(matches_per_query, config.query_id, "left").select(
        *kept, matches
    )


def with_matches(
    queries: DataFrame,
    corpus: DataFrame,
    config: SearchConfig,
    keep_embedding: bool = False,
) -> DataFrame:
    """Add a `matches` array to each query, holding the corpus columns, `match_rank` and `similarity`.

    Duplicate queries are not guaranteed to be deduplicated.
    """
    output_cols = [
        name for name in queries.columns if keep_embedding or name != "embedding"
    ]
    strategy = _match_broadcast if fits_broadcast(corpus) else _match_partitioned
    return strategy(queries, corpus, config, output_cols)


def retrieve_similar(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return one row per distinct query and match. Deduplication runs after scoring, when rows are narrow."""
    required_cols = [config.query_id, "embedding", *filter(None, [config.within])]
    matched_df = with_matches(queries.select(required_cols), corpus, config)
    return matched_df.dropDuplicates([config.query_id]).select(
        config.query_id, F.inline("matches")
    )
