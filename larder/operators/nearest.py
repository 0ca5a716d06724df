"""Exact nearest-neighbour search within groups, for low-dimensional points.

Each group's candidates are sorted along a Z-order curve and partitioned into spatially compact
blocks. A query point probes only the blocks whose bounding box is no farther away than a
known candidate. Probes are shuffled by block, so a large group is searched by many tasks,
and each query scans only a few of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.joins import sharded_cogroup
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize

BLOCK_POINTS = 2048

# Caps the block count to bound the size of the bounding-box broadcast. Blocks grow beyond `BLOCK_POINTS` if needed.
_MAX_BLOCKS = 100_000
_QUERIES_PER_SHARD = 20_000
# Small enough to fit in the CPU cache.
_DISTANCES_PER_BATCH = 1 << 16
_FAN_OUT = 8
_WHOLE_GROUP_BLOCK = -1


def _z_order(coordinates: Sequence[str], low: float, high: float) -> Column:
    """Compute a point's Z-order (Morton) code. Parsing binary digits in base 2^d spaces them d bits apart."""
    steps = (1 << 60 // max(len(coordinates), 2)) - 1
    quantized = (
        F.floor((F.col(name) - low) / (high - low) * steps) for name in coordinates
    )
    spread_bits = (
        F.conv(F.bin(value), 1 << len(coordinates), 10).cast("bigint")
        for value in quantized
    )
    return sum(F.shiftleft(bits, axis) for axis, bits in enumerate(spread_bits))


def _to_point_matrix(
    table: pa.Table | pa.RecordBatch, coordinates: Sequence[str]
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in coordinates])


def _group_row_indices(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[object, np.ndarray]]:
    indexed = pa.table({"value": column, "row": np.arange(len(column))})
    grouped = indexed.group_by("value", use_threads=False).aggregate([("row", "list")])
    return zip(grouped["value"].to_pylist(), grouped["row_list"].to_numpy())


def _find_candidate_boxes(
    points: np.ndarray, boxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (point, box) index pairs where the box may contain the point's nearest candidate.

    Each box consists of its lower corner, its upper corner and one candidate inside it (the pivot).
    Neighbouring boxes are pruned hierarchically, so each point is compared with only a few of them.
    """
    if len(boxes) == 1:
        return np.arange(len(points)), np.zeros(len(points), int)
    starts = np.arange(0, len(boxes), _FAN_OUT)
    low, high, pivots = boxes.transpose(1, 0, 2)
    parents = np.stack(
        [
            np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts),
            pivots[starts],
        ],
        axis=1,
    )
    point, parent = _find_candidate_boxes(points, parents)
    point = point.repeat(_FAN_OUT)
    box = (starts[parent, None] + np.arange(_FAN_OUT)).ravel()
    point = point[box < len(boxes)]
    box = box[box < len(boxes)]
    queries = points[point]
    upper_bound = np.full(len(points), np.inf)
    np.minimum.at(upper_bound, point, np.square(queries - pivots[box]).sum(axis=1))
    within_bound = (
        np.square(queries - queries.clip(low[box], high[box])).sum(axis=1)
        <= upper_bound[point]
    )
    return point[within_bound], box[within_bound]


def _find_nearest_indices(points: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return the index of the nearest candidate c in the block for each point p, by minimising |c|^2/2 - dot(p, c)."""
    weights = np.vstack([-block.T, np.square(block).sum(axis=1) / 2])
    padded = np.column_stack([points, np.ones(len(points))])
    batch_size = max(1, _DISTANCES_PER_BATCH // len(block))
    batches = (
        padded[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate([(batch @ weights).argmin(axis=1) for batch in batches])


def _partition_into_blocks(
    candidates: DataFrame,
    group_col: str,
    coordinates: Sequence[str],
    bounds: tuple[float, float],
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with a `_block` ID, and the bounding `_box` of each block in multi-block groups."""
    sort_cols = [group_col, "_z", *coordinates]
    encoded = candidates.withColumn(
        "_z", _z_order(coordinates, *bounds)
    ).repartitionByRange(*sort_cols)
    indexed = materialize(
        encoded.sortWithinPartitions(*sort_cols).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    block_points = max(BLOCK_POINTS, indexed.count() // _MAX_BLOCKS)
    blocks = indexed.select(
        *candidates.columns, F.expr(f"_place div {block_points}").alias("_block")
    )
    pivot = F.min_by(F.array(*coordinates), F.xxhash64(*coordinates))
    box = F.concat(
        F.array(*map(F.min, coordinates)), F.array(*map(F.max, coordinates)), pivot
    )
    boxes = materialize(
        blocks.groupBy(group_col, "_block")
        .agg(box.alias("_box"))
        .withColumn("_is_cut", F.count("*").over(Window.partitionBy(group_col)) > 1)
        .filter("_is_cut")
    )
    joined = blocks.join(F.broadcast(boxes.drop("_box")), [group_col, "_block"], "left")
    block = F.when(F.col("_is_cut"), F.col("_block")).otherwise(_WHOLE_GROUP_BLOCK)
    return joined.select(*candidates.columns, block.alias("_block")), boxes


def _assign_queries_to_blocks(
    queries: DataFrame, boxes: DataFrame, group_col: str, coordinates: Sequence[str]
) -> DataFrame:
    """Replicate each query row once for every `_block` it must probe."""
    box_table = boxes.toArrow().sort_by("_block")
    all_blocks = box_table["_block"].to_numpy()
    all_corners = (
        box_table["_box"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 3, len(coordinates))
    )
    boxes_by_group = queries.sparkSession.sparkContext.broadcast(
        {
            key: (all_blocks[rows], all_corners[rows])
            for key, rows in _group_row_indices(box_table[group_col])
        }
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_point_matrix(batch, coordinates)
            unrouted = np.ones(batch.num_rows, bool)
            for key, rows in _group_row_indices(batch[group_col]):
                if key in boxes_by_group.value:
                    blocks, corners = boxes_by_group.value[key]
                    point, box = _find_candidate_boxes(points[rows], corners)
                    unrouted[rows] = False
                    yield batch.take(rows[point]).append_column(
                        "_block", pa.array(blocks[box])
                    )
            yield batch.filter(unrouted).append_column(
                "_block", pa.array(np.full(unrouted.sum(), _WHOLE_GROUP_BLOCK))
            )

    return queries.mapInArrow(
        route_queries, StructType(list(queries.schema)).add("_block", "long")
    )


def nearest_in_group(
    queries: DataFrame,
    candidates: DataFrame,
    id_col: str,
    group_col: str,
    coordinates: Sequence[str],
    bounds: tuple[float, float],
) -> DataFrame:
    """Join each query to the nearest candidate in its group, adding the Euclidean `distance`.

    Queries whose group has no candidates are omitted. Supports up to five coordinates, all within
    `bounds`. The two DataFrames must share no columns other than the coordinates and `group_col`.
    """
    query_cols = [name for name in queries.columns if name not in coordinates]
    value_cols = [
        name for name in candidates.columns if name not in (group_col, *coordinates)
    ]
    distinct_points = top_k_per_key(
        candidates, [group_col, *coordinates], value_cols, 1, "_copy"
    ).drop("_copy")
    blocks, boxes = _partition_into_blocks(
        distinct_points, group_col, coordinates, bounds
    )
    probes = materialize(
        _assign_queries_to_blocks(queries, boxes, group_col, coordinates)
    )

    def find_nearest(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_points = _to_point_matrix(shard, coordinates)
        candidate_points = _to_point_matrix(block, coordinates)
        best = _find_nearest_indices(query_points, candidate_points)
        matches = {name: shard[name] for name in query_cols} | {
            name: block[name].take(best) for name in value_cols
        }
        return pa.table(
            matches
            | {
                "distance": np.linalg.norm(
                    query_points - candidate_points[best], axis=1
                )
            }
        )

    schema = StructType(
        [*queries.select(query_cols).schema, *candidates.select(value_cols).schema]
    ).add("distance", "double")
    block_matches = sharded_cogroup(
        probes,
        blocks,
        [group_col, "_block"],
        find_nearest,
        schema,
        spread_by=id_col,
        shard_rows=_QUERIES_PER_SHARD,
    )
    return top_k_per_key(
        block_matches, [id_col], ["distance", *value_cols], 1, "_rank"
    ).drop("_rank")
