"""Test approximate nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from larder.llm import neighbours, queries
from larder.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tests.builders import make_df
from tests.compare import tables_folder
from tests.llm.corpus import collect_all, make_documents_df, read_fixture_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_clustered_points() -> dict[int, list[float]]:
    """Generate tight clusters with varying norms, one vector shared by a third of the rows, and one outlier."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 12)) * rng.uniform(0.5, 3, (30, 1))
    points = centres[rng.integers(30, size=900)] + 0.05 * rng.normal(size=(900, 12))
    points[1::3], points[0] = points[1], 100 * rng.normal(size=12)
    return dict(enumerate(points.astype(np.float32).tolist()))


def search(spark, rows: list[tuple], query_filter: str, **options):
    vectors_df = make_documents_df(spark, rows, "vec_id bigint, embedding array<float>")
    return neighbours.build_index(vectors_df, **options).search(
        vectors_df.filter(query_filter)
    )


@pytest.fixture(scope="module")
def found(spark):
    edge_case_rows = [
        (0, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (1, [4, 4]),
        (4, [1, 0, 0]),
        (None, [1, 0]),
    ]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
        return collect_all(
            spark,
            large=True,
            shared=lambda: queries.nearest_neighbours(spark, tables_folder("sf0.01")),
            clustered=lambda: search(
                spark,
                list(make_clustered_points().items()),
                "vec_id % 10 = 0",
                bucket_rows=4,
            ),
            odd=lambda: search(
                spark,
                [*edge_case_rows, *edge_case_rows, *enumerate(INVALID_EMBEDDINGS, 10)],
                "vec_id = 0 OR vec_id >= 4",
            ),
            empty=lambda: search(spark, [], "true"),
        )


def measure_recall(
    rows: list, points: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Assert that each query has ten ranked results with exact distances, and return recall@10."""
    hits = 0
    for query_id in query_ids:
        results = sorted(row[1:] for row in rows if row.query_id == query_id)
        distances = {
            vec_id: math.dist(points[query_id], point)
            for vec_id, point in points.items()
            if vec_id != query_id
        }
        assert [rank for rank, _, _ in results] == list(range(1, 11))
        assert [score for _, _, score in results] == pytest.approx(
            [distances[vec_id] for _, vec_id, _ in results], rel=1e-12
        )
        assert results == sorted(results, key=lambda row: (row[2], row[1]))
        hits += len(
            {vec_id for _, vec_id, _ in results}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


def test_recall_on_fixture_embeddings(found):
    points = {
        row["vec_id"]: row["embedding"] for row in read_fixture_rows("embeddings")
    }
    assert (
        measure_recall(
            found["shared"], points, [vec_id for vec_id in points if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_recall_with_hot_vector_oversized_buckets_and_outlier(found):
    assert (
        measure_recall(
            found["clustered"], make_clustered_points(), list(range(0, 900, 10))
        )
        >= 0.95
    )


def test_handles_few_candidates_ties_duplicates_and_invalid_vectors(found):
    assert sorted(map(tuple, found["odd"])) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 5.0),
    ]
    assert found["empty"] == []


def test_query_explodes_to_one_row_per_bucket_group_with_probe_bitmask(spark):
    probes_df = make_df(
        spark,
        "id bigint, vector array<float>, buckets array<bigint>",
        [(7, [1.0], [95, -1, 64, 3, 66])],
    )
    group_rows = neighbours.explode_bucket_groups(probes_df).collect()
    assert [(row.shelf, row.slots) for row in group_rows] == [
        (-1, 1 << 31),
        (0, 0b1000),
        (2, 1 << 31 | 0b101),
    ]


def test_fast_transform_matches_hadamard_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    tables = CrossPolytopeTables(tables=2, bits=7)
    vectors = np.random.default_rng(1).normal(size=(5, 10))
    ((_, primary_buckets),), ((_, probed_buckets),) = tables.buckets(
        vectors
    ), tables.buckets(vectors, probes=128)
    assert (probed_buckets[:, :, :1] == primary_buckets).all()
    assert [len(set(buckets.ravel())) for buckets in probed_buckets] == [256] * 5
