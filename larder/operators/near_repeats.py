"""Approximate nearest-neighbour search for each embedding's most similar predecessor, over a log of any length.

Embeddings that are identical after normalisation are matched to their first occurrence and deduplicated.
The rest are partitioned into cells of similar vectors, and oversized cells are split recursively, so
dense regions get finer cells. A vector near a cell boundary also probes the neighbouring cells.

Only sketches are shuffled to the cells and compared there. Full vectors are stored once and fetched
to compute the exact similarity of each row's top candidates.

The recall of a single partitioning depends on the data, so it is measured against an exact search on a
sample. Independent partitioning rounds are added until they find nearly all of the sample's matches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.sketches import SKETCH_ERROR, from_sketches, to_sketches
from larder.functions.vectors import (
    DIMENSIONS,
    to_millionths,
    normalise_rows,
    extract_valid_vectors,
    slice_vector_batches,
)
from larder.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    sharded_cogroup,
)
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize, union_by_name, write_and_read

logger = logging.getLogger(__name__)

# At this size, a cell's sketches take 4 MB.
CELL_VECTORS = 8192

# A match counts towards recall if its similarity is within this tolerance of the true best match.
_RECALL_TOLERANCE = 0.02
# Minimum sampled matches for a reliable recall estimate, and the minimum rounds to run when there are fewer.
_TELLING_MATCHES, _BLIND_DIVISIONS = 100, 3
_MAX_DEPTH = 6
_MAX_CHILDREN = 256
_SAMPLE_PER_CHILD = 24
_KMEANS_ITERATIONS = 6
# A vector probes up to this many additional cells, if they score nearly as well as its own.
_MAX_PROBES = 2
_PROBE_MARGIN = 0.1
_PROBES_PER_SHARD = 8192
_PROBES_PER_MATMUL = 512
_VECTORS_PER_MATMUL = 1024
# Sketches can misrank near-ties, so up to this many candidates are verified against the full vectors.
_MAX_CANDIDATES = 3
_CANDIDATE_MARGIN = 0.01


def _to_blobs(matrix: np.ndarray) -> pa.Array:
    values = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    return pa.Array.from_buffers(
        pa.binary(4 * DIMENSIONS), len(matrix), [None, values]
    ).cast(pa.binary())


def _from_blobs(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), np.float32).reshape(
        -1, DIMENSIONS
    )


def _pack_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalise valid embeddings and encode them as binary, which Spark hashes and shuffles much faster than arrays."""
    for batch in slice_vector_batches(batches):
        valid_indices, matrix = extract_valid_vectors(batch["embedding"])
        rows = batch.drop_columns("embedding").take(valid_indices)
        unit_vectors = normalise_rows(matrix)
        yield rows.append_column("vector", _to_blobs(unit_vectors)).append_column(
            "sketch", to_sketches(unit_vectors)
        )


def _fit_child_centroids(sample: pa.Table) -> pa.Table:
    """Fit child centroids by running spherical k-means on a cell's mean-centred sample."""
    unit_vectors = from_sketches(sample.sort_by("draw")["sketch"])
    centre = unit_vectors.mean(axis=0, keepdims=True)
    residuals = normalise_rows(unit_vectors - centre).astype(np.float32)
    centroids = residuals[: sample["children"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (residuals @ centroids.T).argmax(axis=1)
        centroids = normalise_rows(
            (np.unique(nearest)[:, None] == nearest) @ residuals
        ).astype(np.float32)
    num_centroids = len(centroids)
    return pa.table(
        {
            "cell": sample["cell"][:num_centroids],
            "centre": _to_blobs(centre.repeat(num_centroids, axis=0)),
            "direction": _to_blobs(centroids),
        }
    )


def _assign_to_child_cells(vectors: pa.Table, children: pa.Table) -> pa.Table:
    """Assign each vector to its nearest child cell. Only cell members (`resident` rows) probe additional cells."""
    residuals = normalise_rows(
        from_sketches(vectors["sketch"]) - _from_blobs(children["centre"][:1])
    )
    scores = residuals @ _from_blobs(children["direction"]).T
    best = np.argsort(-scores, axis=1)[:, : 1 + _MAX_PROBES]
    scores = np.take_along_axis(scores, best, axis=1)
    is_member = vectors["resident"].to_numpy()[:, None]
    is_best = np.arange(best.shape[1]) == 0
    row, rank = np.nonzero(
        is_best | is_member & (scores >= scores[:, :1] - _PROBE_MARGIN)
    )
    assigned = vectors.select(["slot", "id", "time", "sketch"]).take(row)
    assigned = assigned.append_column("cell", children["child"].take(best[row, rank]))
    return assigned.append_column(
        "resident", pa.array((is_member & is_best)[row, rank])
    )


def _split_large_cells(assigned: DataFrame, seed: int) -> DataFrame:
    """Split cells until none has more than about `CELL_VECTORS` members."""
    leaves, columns = [], assigned.columns
    num_children = F.least(
        F.ceil(8 * F.col("count") / CELL_VECTORS), F.lit(_MAX_CHILDREN)
    )
    for depth in range(_MAX_DEPTH + 1):
        oversized = materialize(
            assigned.filter("resident")
            .groupBy("cell")
            .count()
            .filter(F.col("count") > CELL_VECTORS)
        )
        if oversized.isEmpty():
            break
        joined = lookup_join(assigned, oversized, ["cell"], "left", spread_by="id")
        leaves.append(joined.filter(F.col("count").isNull()).select(columns))
        to_split = joined.filter(F.col("count").isNotNull()).withColumn(
            "draw", F.xxhash64(F.lit([seed, depth]), "id")
        )
        if depth == _MAX_DEPTH:
            # Clustering cannot separate these vectors, so hash each into one bucket and have it probe all the others.
            num_buckets = F.ceil(F.col("count") / CELL_VECTORS)
            probes = to_split.withColumn(
                "part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )
            is_member = F.col("resident") & (
                F.col("part") == F.pmod("draw", num_buckets)
            )
            assigned = probes.withColumns(
                {"cell": F.xxhash64("cell", "part"), "resident": is_member}
            ).select(columns)
            break
        sample = to_split.filter(
            F.col("resident")
            & (F.pmod("draw", "count") < num_children * _SAMPLE_PER_CHILD)
        )
        centroids = (
            sample.withColumn("children", num_children)
            .groupBy("cell")
            .applyInArrow(
                _fit_child_centroids, "cell bigint, centre binary, direction binary"
            )
            .withColumn("child", F.xxhash64("cell", "direction"))
        )
        reassigned = sharded_cogroup(
            to_split.select(columns),
            materialize(centroids),
            ["cell"],
            _assign_to_child_cells,
            assigned.schema,
            spread_by="id",
            shard_rows=_PROBES_PER_SHARD,
        )
        assigned = write_and_read(reassigned)
    return union_by_name([*leaves, assigned])


def _select_candidates(queries: pa.Table, members: pa.Table, least: float) -> pa.Table:
    """Select each query's most similar earlier cell members that may reach similarity `least`, given sketch error."""
    # Each member is also a query in its own cell. Its query row sorts just before its member row, avoiding self-matches.
    rows = pa.concat_tables(
        [queries, members.select(queries.column_names).cast(queries.schema)]
    )
    order = pc.sort_indices(
        rows, [("time", "ascending"), ("id", "ascending")]
    ).to_numpy()
    is_member = order >= queries.num_rows
    queries = rows.take(order[~is_member])
    members = rows.take(order[is_member])
    cutoffs = is_member.cumsum()[~is_member]
    member_vectors = from_sketches(members["sketch"])
    best = np.zeros((len(cutoffs), _MAX_CANDIDATES), np.int64)
    estimates = np.full((len(cutoffs), _MAX_CANDIDATES), -2.0)
    for start in range(np.searchsorted(cutoffs, 1), len(cutoffs), _PROBES_PER_MATMUL):
        block = slice(start, start + _PROBES_PER_MATMUL)
        cosines = (
            from_sketches(queries["sketch"][block])
            @ member_vectors[: cutoffs[block][-1]].T
        )
        cosines[np.arange(cosines.shape[1]) >= cutoffs[block, None]] = -2
        for rank in range(_MAX_CANDIDATES):
            top_indices = np.arange(len(cosines)), cosines.argmax(axis=1)
            best[block, rank], estimates[block, rank] = (
                top_indices[1],
                cosines[top_indices],
            )
            cosines[top_indices] = -2
    row, rank = np.nonzero(
        estimates
        >= np.maximum(estimates[:, :1] - _CANDIDATE_MARGIN, least - SKETCH_ERROR)
    )
    matches = members.select(["slot", "id"]).take(best[row, rank])
    names = ["slot", "earlier_slot", "earlier_id", "estimate"]
    return pa.table(
        [queries["slot"].take(row), *matches.columns, estimates[row, rank]], names
    )


def _find_best_earlier_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Find each query's most similar earlier candidate, using the full vectors."""
    candidates = candidates.sort_by([("time", "ascending"), ("id", "ascending")])
    cosines = (
        normalise_rows(_from_blobs(queries["vector"]))
        @ normalise_rows(_from_blobs(candidates["vector"])).T
    )
    query_time, query_id = (
        queries[name].to_numpy()[:, None] for name in ("time", "id")
    )
    candidate_time, candidate_id = (
        candidates[name].to_numpy() for name in ("time", "id")
    )
    cosines[
        (candidate_time > query_time)
        | (candidate_time == query_time) & (candidate_id >= query_id)
    ] = -2
    best = cosines.argmax(axis=1)
    similarity = to_millionths(cosines.max(axis=1)) / 1e6
    return pa.table(
        {
            "id": queries["id"],
            "earlier_id": candidate_id[best],
            "similarity": similarity,
        }
    )


def _find_brute_force_matches(
    sample: DataFrame, vectors: DataFrame, schema: StructType
) -> DataFrame:
    """Broadcast a bounded `sample`, scan all `vectors`, and return each sampled vector's best match per block."""
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in pa.table(batch).to_batches(_VECTORS_PER_MATMUL)
        ):
            yield from _find_best_earlier_matches(
                broadcast_sample.value, pa.table(block)
            ).to_batches()

    return vectors.mapInArrow(scan, schema)


def _search_cells(sketches: DataFrame, seed: int, least: float) -> DataFrame:
    assigned = _split_large_cells(
        sketches.selectExpr("*", "0L AS cell", "true AS resident"), seed
    )
    queries = assigned.drop("resident")
    members = assigned.filter("resident").drop("resident")
    schema = sketches.selectExpr(
        "slot", "slot AS earlier_slot", "id AS earlier_id", "0D AS estimate"
    ).schema
    selector = partial(_select_candidates, least=least)
    return sharded_cogroup(
        queries,
        members,
        ["cell"],
        selector,
        schema,
        spread_by="id",
        shard_rows=_PROBES_PER_SHARD,
    )


def _score_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_vector_batches(batches):
        queries, candidates = (
            normalise_rows(_from_blobs(batch[name]))
            for name in ("vector", "earlier_vector")
        )
        similarity = to_millionths(np.einsum("ij,ij->i", queries, candidates)) / 1e6
        yield batch.select(["id", "earlier_id"]).append_column(
            "similarity", pa.array(similarity)
        )


def _verify(candidates: DataFrame, vectors: DataFrame, schema: StructType) -> DataFrame:
    """Compute the exact similarity of each row's top candidates."""
    estimate = F.col("estimate")
    deduplicated = candidates.groupBy("slot", "earlier_slot", "earlier_id").agg(
        F.max(estimate).alias("estimate")
    )
    top_k = top_k_per_key(
        deduplicated, ["slot"], [estimate.desc(), "earlier_id"], _MAX_CANDIDATES, "rank"
    )
    top_k = top_k.withColumn(
        "gap", F.max(estimate).over(Window.partitionBy("slot")) - estimate
    )
    pairs = materialize(
        top_k.filter(F.col("gap") <= _CANDIDATE_MARGIN).select("slot", "earlier_slot")
    )
    queries = vectors.select("slot", "id", "vector")
    earlier = queries.toDF("earlier_slot", "earlier_id", "earlier_vector")
    if fits_broadcast(pairs):
        queries = queries.join(F.broadcast(pairs.select("slot")), "slot", "semi")
        pairs = F.broadcast(pairs)
    joined = earlier.join(pairs, "earlier_slot").join(queries.hint("merge"), "slot")
    return joined.select("id", "earlier_id", "vector", "earlier_vector").mapInArrow(
        _score_candidate_pairs, schema
    )


def find_nearest_earlier(
    df: DataFrame,
    threshold: float,
    *,
    recall: float = 0.98,
    sample_rows: int = 1024,
    max_divisions: int = 32,
) -> DataFrame:
    """Return the best `earlier_id` found and its exact `similarity` for each row of `id`, `time` and `embedding`.

    Earlier means a smaller time, with ties broken by smaller id. Rows with no match at or above
    `threshold` are omitted. The search stops once it reaches the target `recall` on a sample of `sample_rows`
    rows, or with a warning after `max_divisions` partitioning rounds, which bounds the work per row.
    """
    packed_schema = df.selectExpr(
        "id", "time", "binary(null) AS vector", "binary(null) AS sketch"
    ).schema
    packed = df.select("id", "time", "embedding").mapInArrow(
        _pack_embeddings, packed_schema
    )
    # `slot` uniquely identifies a stored row, even when ids are duplicated.
    packed = packed.withColumns(
        {"digest": F.sha2("vector", 256), "slot": F.monotonically_increasing_id()}
    )
    packed = write_and_read(packed)
    originals = write_and_read(
        top_k_per_key(packed.drop("vector"), ["digest"], ["time", "id"], 1, "copy")
    )
    first_ids = originals.select("digest", F.col("id").alias("earlier_id"))
    duplicates = lookup_join(
        packed.select("id", "digest").distinct(),
        first_ids,
        ["digest"],
        "inner",
        spread_by="id",
    )
    duplicates = duplicates.filter("id != earlier_id").select(
        "id", "earlier_id", F.lit(1.0).alias("similarity")
    )

    vectors = packed.select("slot", "id", "time", "vector")
    sketches = originals.select("slot", "id", "time", "sketch")
    schema = duplicates.schema.toNullable()
    min_similarity = max(threshold, -1)
    matches = duplicates.filter(F.lit(threshold <= 1))
    is_match = F.col("similarity") >= min_similarity
    sample_slots = broadcast_if_small(
        materialize(
            sketches.orderBy(F.xxhash64("id")).limit(sample_rows).select("slot")
        )
    )
    sample = vectors.join(sample_slots, "slot", "semi")
    if (num_vectors := sketches.count()) <= min(sample_rows, CELL_VECTORS):
        matches = matches.union(
            _find_brute_force_matches(sample, sample, schema).filter(is_match)
        )
    else:
        true_matches = _find_brute_force_matches(sample, vectors, schema).filter(
            is_match
        )
        ground_truth = materialize(
            true_matches.groupBy("id").agg(F.max("similarity").alias("best"))
        )
        candidates = []
        total = ground_truth.count()
        is_hit = is_match & (F.col("similarity") >= F.col("best") - _RECALL_TOLERANCE)
        for num_rounds in range(1, max_divisions + 1):
            candidates.append(
                materialize(_search_cells(sketches, num_rounds, min_similarity))
            )
            sample_matches = _verify(
                union_by_name(candidates).join(sample_slots, "slot", "semi"),
                vectors,
                schema,
            )
            hits = (
                sample_matches.join(F.broadcast(ground_truth), "id")
                .filter(is_hit)
                .select("id")
                .distinct()
                .count()
            )
            if num_vectors <= CELL_VECTORS:
                # There is only one cell, so all pairs have already been compared.
                break
            if hits >= recall * total and (
                total >= _TELLING_MATCHES or num_rounds >= _BLIND_DIVISIONS
            ):
                break
        level = logging.INFO if hits >= recall * total else logging.WARNING
        logger.log(
            level,
            "%d divisions found %d of %d sampled matches.",
            num_rounds,
            hits,
            total,
        )
        matches = matches.union(
            _verify(union_by_name(candidates), vectors, schema).filter(is_match)
        )
    return top_k_per_key(
        matches, ["id"], [F.desc("similarity"), "earlier_id"], 1, "rank"
    ).drop("rank")
