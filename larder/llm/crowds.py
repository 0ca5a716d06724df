"""Link the near-duplicates in a hot bucket without pairwise comparisons.

Jaccard distance is a metric, so each member is compared only once, with the bucket's centre. By the triangle
inequality, two members are similar if their distances to the centre sum to at most the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import map_groups, count_values, slice_text_batches
from larder.llm.minhash import build_shingle_sets
from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize

_CENTRE_SAMPLE_SIZE = 15
_CANDIDATE_SAMPLE_SIZE = 4 * _CENTRE_SAMPLE_SIZE
_ROUNDING_TOLERANCE = 1e-9


def _compute_centres(
    n: int, samples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sample in samples:
        shingles, counts = count_values(
            np.concatenate(build_shingle_sets(sample["text"], n))
        )
        yield pa.record_batch(
            {
                "home": sample["home"][:1],
                "centre": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )


def _compute_centre_distances(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        distances = []
        for shingles, centre_bytes in zip(
            build_shingle_sets(batch["text"], n), batch["centre"].to_pylist()
        ):
            centre = np.frombuffer(centre_bytes, np.int64)
            intersection_size = len(
                np.intersect1d(shingles, centre, assume_unique=True)
            )
            distances.append(
                1
                - intersection_size / (len(shingles) + len(centre) - intersection_size)
            )
        yield batch.select(["node", "home"]).append_column(
            "distance", pa.array(distances)
        )


def sample_bucket_members(members: DataFrame) -> DataFrame:
    """Sample a few dozen `members` per hot bucket, regardless of its `crowd_size`, without a shuffle."""
    return members.filter(
        F.pmod(F.xxhash64("home", "node"), "crowd_size") < _CANDIDATE_SAMPLE_SIZE
    )


def find_cores(
    members: DataFrame, n: int, threshold: float, *, pairwise: bool
) -> DataFrame:
    """Return the `node` and `home` of the `members` whose links within their home bucket need no verification.

    If `pairwise`, all nodes in a core are similar to each other. Otherwise they are all similar to the node
    closest to the centre, which gives a much larger core. The centre is the set of shingles found in the
    `text` of a majority of sampled members; a poor centre shrinks the core but never causes false positives.
    """
    samples = top_k_per_key(
        sample_bucket_members(members),
        ["home"],
        [F.xxhash64("node")],
        _CENTRE_SAMPLE_SIZE,
        "place",
    )
    centres = materialize(
        map_groups(
            samples,
            ["home"],
            partial(_compute_centres, n),
            "home bigint, centre binary",
        )
    )
    with_centre = lookup_join(members, centres, ["home"], "inner", spread_by="node")
    distances = with_centre.mapInArrow(
        partial(_compute_centre_distances, n),
        "node bigint, home bigint, distance double",
    )
    distances = materialize(distances)
    distance = F.col("distance")
    max_distance = 1 - threshold - _ROUNDING_TOLERANCE
    if pairwise:
        return distances.filter(2 * distance <= max_distance).select("node", "home")
    min_distances = materialize(
        distances.groupBy("home").agg(F.min(distance).alias("least"))
    )
    with_min_distance = lookup_join(
        distances, min_distances, ["home"], "inner", spread_by="node"
    )
    return with_min_distance.filter(distance + F.col("least") <= max_distance).select(
        "node", "home"
    )
