"""Approximate nearest neighbours by Euclidean distance, from cross-polytope hash tables.

Every vector is filed in one bucket of each table, and buckets lie on shelves. A query is sent once to
each shelf on which it probes, is compared exactly with what the probed buckets hold, and keeps the
nearest. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from larder.llm.batches import (
    as_lists,
    list_lengths,
    map_groups,
    positions_in_runs,
    find_run_starts,
)
from larder.llm.cross_polytope import BUCKET_GROUP_BITS, CrossPolytopeTables
from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize

TILE_ROWS = 6144

_ROWS_PER_BLOCK = 512
_MATCHES_PER_FLUSH = 500_000
_PAIR_BATCH_SIZE = 8192
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"

type _Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _select_valid_points(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    points = rows.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    points = points.filter(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda value: value != 0)
    )
    return top_k_per_key(points, ["id"], ["vector"], 1, "place").drop("place")


def _group_by_dimension(
    points: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The points of each length, and their vectors as a matrix of doubles."""
    lengths = list_lengths(points["vector"])
    for length in set(lengths.tolist()):
        alike = points.filter(lengths == length)
        yield alike, alike["vector"].flatten().to_numpy().astype(float).reshape(
            -1, length
        )


def _find_nearest_in_tile(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> _Matches:
    """A matrix product shortlists whatever could be among the nearest despite rounding; differences decide."""
    squares = (queries**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1)
    others = query_ids[:, None] != ids
    rough = np.where(others, squares - 2 * queries @ rows.T, np.inf)
    slack = 1e-12 * squares
    last = min(k, len(ids)) - 1
    bar = np.partition(rough + slack, last, axis=1)[:, last, None]
    query, row = np.nonzero(others & ~(rough - slack > bar))
    scores = np.empty(len(query))
    for start in range(0, len(query), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        scores[pairs] = np.sqrt(
            ((queries[query[pairs]] - rows[row[pairs]]) ** 2).sum(axis=1)
        )
    return query_ids[query], ids[row], scores


def _merge_top_k(found: Iterable[_Matches], k: int) -> Iterator[pa.RecordBatch]:
    """Keep each query's best `k` over many tiles, so that few rows reach the shuffle."""

    def best_of(parts: list[_Matches]) -> pa.RecordBatch:
        query_ids, ids, scores = map(np.concatenate, zip(*parts))
        order = np.lexsort([ids, scores, query_ids])
        order = order[find_run_starts(query_ids[order], ids[order])]
        order = order[
            positions_in_runs(
                np.diff(find_run_starts(query_ids[order]), append=len(order))
            )
            < k
        ]
        return pa.record_batch(
            {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
        )

    waiting, size = [], 0
    for matches in found:
        waiting.append(matches)
        if (size := size + len(matches[0])) >= _MATCHES_PER_FLUSH:
            yield best_of(waiting)
            waiting, size = [], 0
    if waiting:
        yield best_of(waiting)


def _split_into_blocks(chosen: np.ndarray) -> list[np.ndarray]:
    indexes = np.flatnonzero(chosen)
    return [
        indexes[start : start + _ROWS_PER_BLOCK]
        for start in range(0, len(indexes), _ROWS_PER_BLOCK)
    ]


def _rerank(k: int, tiles: Iterator[pa.RecordBatch]) -> Iterator[_Matches]:
    for tile, vectors in (part for tile in tiles for part in _group_by_dimension(tile)):
        ids, asks, slots = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("id", "asks", "slots")
        )
        for slot in np.unique(slots[~asks]):
            in_bucket = (slots & slot) != 0
            for asking, filed in product(
                _split_into_blocks(in_bucket & asks),
                _split_into_blocks(in_bucket & ~asks),
            ):
                yield _find_nearest_in_tile(
                    ids[asking], vectors[asking], ids[filed], vectors[filed], k
                )


def _brute_force_search(
    sample: pa.RecordBatch, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Matches]:
    asking = {
        vectors.shape[1]: (points["id"].to_numpy(), vectors)
        for points, vectors in _group_by_dimension(sample)
    }
    blocks = (
        batch.slice(start, _ROWS_PER_BLOCK)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BLOCK)
    )
    for points, vectors in (
        part for block in blocks for part in _group_by_dimension(block)
    ):
        if vectors.shape[1] in asking:
            yield _find_nearest_in_tile(
                *asking[vectors.shape[1]], points["id"].to_numpy(), vectors, k
            )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_key(
        matches.distinct(), ["query_id"], ["score", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_buckets(
    points: DataFrame, tables: CrossPolytopeTables, probes: int
) -> DataFrame:
    def hash_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for alike, vectors in (
            part for batch in batches for part in _group_by_dimension(batch)
        ):
            for rows, buckets in tables.buckets(vectors, probes):
                lists = as_lists(
                    buckets.ravel(), np.full(len(buckets), buckets[0].size)
                )
                yield alike[rows].append_column("buckets", lists)

    return points.mapInArrow(
        hash_points,
        StructType([*points.schema, StructField("buckets", ArrayType(LongType()))]),
    )


def _collect_as_batch(points: DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        points.toArrow().to_struct_array().combine_chunks()
    )


def _calibrate_probes(
    points: DataFrame,
    sample: pa.RecordBatch,
    tables: CrossPolytopeTables,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """The fewest probes that find enough of the sample's true neighbours among all points, and their recall."""
    truth = materialize(
        _rank_matches(
            points.mapInArrow(
                lambda batches: _merge_top_k(
                    _brute_force_search(sample, k, batches), k
                ),
                _MATCHES_SCHEMA,
            ),
            k,
        )
    )
    pairs = (
        points.join(F.broadcast(truth), F.col("id") == F.col("vec_id"))
        .select("query_id", "buckets")
        .collect()
    )
    homes: dict[int, list[list[int]]] = {}
    for query_id, buckets in pairs:
        homes.setdefault(query_id, []).append(buckets)
    limit = 1
    while pairs:
        limit = min(4 * limit, 1 << tables.bits)
        found = np.zeros(limit)
        for queries, vectors in _group_by_dimension(sample):
            for rows, probed in tables.buckets(vectors, limit):
                for query_id, buckets in zip(queries["id"][rows].to_pylist(), probed):
                    wanted = np.array(homes.get(query_id, []), np.int64).reshape(
                        -1, tables.tables, 1
                    )
                    found += np.logical_or.accumulate(
                        (buckets == wanted).any(axis=1), axis=1
                    ).sum(axis=0)
        if len(enough := np.flatnonzero(found >= target_recall * len(pairs))):
            return int(enough[0]) + 1, float(found[enough[0]] / len(pairs))
    return 1 << tables.bits, 1.0


def explode_bucket_groups(rows: DataFrame) -> DataFrame:
    """Each `id` and `vector` once for every `shelf` among its `buckets`, which become the bit mask `slots`."""
    ordered = F.col("ordered")
    width = 1 << BUCKET_GROUP_BITS

    def shelf_of(bucket: Column) -> Column:
        return F.shiftright(bucket, BUCKET_GROUP_BITS)

    def opens_shelf(index: Column) -> Column:
        return ~shelf_of(F.get(ordered, index - 1)).eqNullSafe(shelf_of(ordered[index]))

    def visit(index: Column) -> Column:
        shelf = shelf_of(ordered[index])
        buckets = F.filter(
            F.slice(ordered, index + 1, width), lambda bucket: shelf_of(bucket) == shelf
        )
        none, one = (F.lit(value).cast("bigint") for value in (0, 1))
        bits = F.transform(
            buckets,
            lambda bucket: F.call_function(
                "shiftleft", one, F.pmod(bucket, width).cast("int")
            ),
        )
        return F.struct(
            shelf.alias("shelf"),
            F.aggregate(bits, none, lambda mask, bit: mask + bit).alias("slots"),
        )

    visits = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), opens_shelf), visit
    )
    return rows.withColumn("ordered", F.sort_array("buckets")).select(
        "id", "vector", F.inline(visits)
    )


def _find_nearest_in_buckets(
    queries: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    entries = (
        explode_bucket_groups(queries)
        .withColumn("asks", F.lit(True))
        .union(explode_bucket_groups(points).withColumn("asks", F.lit(False)))
    )

    # A crowded shelf becomes a grid of tiles: its points are dealt one way and its queries the other.
    asks = F.col("asks")
    grids = entries.groupBy("shelf").agg(
        F.ceil(F.count_if(asks) / TILE_ROWS).alias("width"),
        F.ceil(F.count_if(~asks) / TILE_ROWS).alias("height"),
    )
    width, height = F.col("width"), F.col("height")
    grids = materialize(grids.filter((width > 0) & (height > 0)))
    across = F.pmod(F.xxhash64("id"), width)
    down = F.pmod(F.xxhash64("id"), height)
    own_column = F.sequence(across, width * height - 1, width)
    own_row = F.sequence(down * width, down * width + width - 1)
    tiled = lookup_join(entries, grids, ["shelf"], "inner", spread_by="id").select(
        "id",
        "vector",
        "asks",
        "shelf",
        "slots",
        F.explode(F.when(asks, own_column).otherwise(own_row)).alias("tile"),
    )
    return _rank_matches(
        map_groups(
            tiled,
            ["shelf", "tile"],
            lambda tiles: _merge_top_k(_rerank(k, tiles), k),
            _MATCHES_SCHEMA,
        ),
        k,
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """Stored `points` with their buckets, the `probes` per table, and the `recall` measured for them."""

    points: DataFrame
    tables: CrossPolytopeTables
    k: int
    probes: int
    recall: float

    def search(
        self, queries: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Each query's `k` nearest points found, as `query_id`, `rank`, `vec_id` and the distance `score`.

        Distances are exact, in double precision, and the lower id wins a tie. A query never finds its
        own id. One whose buckets hold fewer than `k` points is compared with all points, tile by tile.
        Queries are sifted like the points, and one that takes no part gets no rows.
        """
        asking = materialize(
            _with_buckets(
                _select_valid_points(queries, vec_id, vector), self.tables, self.probes
            )
        )
        found = materialize(_find_nearest_in_buckets(asking, self.points, self.k))
        served = found.filter(F.col("rank") == self.k).select("query_id")
        remote = asking.join(served.toDF("id"), "id", "anti")
        if not remote.count():
            return found
        one_bucket = {"buckets": F.array(F.size("vector").cast("bigint"))}
        scanned = _find_nearest_in_buckets(
            remote.withColumns(one_bucket), self.points.withColumns(one_bucket), self.k
        )
        return found.join(served, "query_id", "semi").unionByName(scanned)


def build_index(
    rows: DataFrame,
    *,
    k: int = 10,
    target_recall: float = 0.98,
    tables: int = 4,
    bucket_rows: int = 128,
    sample_rows: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourIndex:
    """Index every usable row in `tables` tables with about `bucket_rows` rows to a bucket.

    How many buckets a query must probe depends on the data, so it is measured: `sample_rows` rows are
    searched by brute force against all rows, and the probes are set to reach `target_recall` for them.
    Clustered vectors need few probes. Vectors without any structure need many, as with every index.

    Rows without an id, and vectors that are null, empty, zero or hold null or non-finite values, take
    no part. Rows that share an id count once, with their least vector. Only vectors of equal length
    are compared. An empty table gives an index that finds nothing, and other columns are ignored.
    """
    if min(k, tables, bucket_rows, sample_rows) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "Counts must be positive, and the target recall must lie in (0, 1]."
        )
    # Equal vectors tie, so whatever the query, only their lowest ids can be among its nearest.
    points = materialize(
        top_k_per_key(
            _select_valid_points(rows, vec_id, vector),
            ["vector"],
            ["id"],
            k + 1,
            "copy",
        ).drop("copy")
    )
    size = points.count()
    if size <= bucket_rows:
        hashing = CrossPolytopeTables(tables, bits=1)
        return NeighbourIndex(
            _with_buckets(points, hashing, 1), hashing, k, probes=2, recall=1.0
        )
    sample = _collect_as_batch(
        points.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )
    lengths = np.concatenate(
        [np.linalg.norm(vectors, axis=1) for _, vectors in _group_by_dimension(sample)]
    )
    hashing = CrossPolytopeTables(
        tables,
        math.ceil(math.log2(size / bucket_rows)),
        float(np.median(lengths)) or 1.0,
    )
    points = materialize(_with_buckets(points, hashing, 1))
    return NeighbourIndex(
        points,
        hashing,
        k,
        *_calibrate_probes(points, sample, hashing, k, target_recall),
    )
