"""Tests for the generic operators, checked against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.operators import graphs, joins, ranking
from larder.operators.filters import require_columns
from larder.operators.intervals import build_scd2_intervals
from larder.operators.nearest import nearest_in_group
from larder.operators.order_statistics import values_at_ranks
from tests.builders import make_df, lower_size_limits, collect_sorted


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="code, brands"):
        require_columns(spark.range(1), ["code", "id", "brands"])


def test_surrogate_keys_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"{prefix}{n}" for prefix in ("a", "B", "é", "ｚ", "𝒵") for n in range(40)]
    df = make_df(session, "name string", [(name,) for name in names])
    keyed_df = ranking.add_surrogate_key(df, ["name"], "id", after=7)
    assert keyed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_sorted(keyed_df) == list(enumerate(sorted(names), 8))


def test_head_sample_returns_first_rows_despite_position_gaps(spark):
    rows = [
        (file, position * 70_001)
        for file in ("b", "B", "a")
        for position in range(-4, 5)
    ]
    sample_df = ranking.head_sample(
        make_df(spark, "file string, position bigint", rows), 14, "file", "position"
    )
    assert collect_sorted(sample_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows)[:14], 1)
    ]
    with pytest.raises(ValueError, match="at least one"):
        ranking.head_sample(sample_df, 0, "file", "position")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = make_df(
        spark,
        "id int, key string",
        enumerate(["hot"] * 50 + ["hot, absent"] * 20 + [None] * 20 + ["a", "b"]),
    )
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted(spark, monkeypatch):
    lower_size_limits(monkeypatch)
    df = make_df(spark, "id int, key string", enumerate(["hot"] * 100 + ["cold"] * 5))
    salt_counts_df = df.groupBy("key").agg(
        F.count_distinct(joins.salt(joins.build_hot_key_predicate(df, ["key"]), "id"))
    )
    salt_counts = dict(collect_sorted(salt_counts_df))
    assert salt_counts["cold"] == 1 and salt_counts["hot"] > 50


def test_broadcast_size_check_includes_nested_data(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(
        spark.sql("SELECT array(struct(repeat('x', 100))) AS nested")
    )
    assert not joins.fits_broadcast(
        spark.sql("SELECT array(struct(repeat('x', 1000))) AS nested")
    )


def test_sharded_cogroup_bounds_hot_key_shard_size_and_preserves_rows(spark):
    large_df = make_df(
        spark, "id int, key string", enumerate(["hot"] * 200 + ["cold"] * 3 + ["alone"])
    )
    small_df = make_df(
        spark, "key string", [("hot",), ("hot",), ("cold",), ("unused",)]
    )

    def count_rows(left, right):
        return pa.table(
            {"key": left["key"][:1], "many": [left.num_rows], "few": [right.num_rows]}
        )

    schema = "key string, many bigint, few bigint"
    cold, *hot = collect_sorted(
        joins.sharded_cogroup(
            large_df,
            small_df,
            ["key"],
            count_rows,
            schema,
            spread_by="id",
            shard_rows=25,
        )
    )
    assert cold == ("cold", 3, 1)
    assert sum(left_count for _, left_count, _ in hot) == 200
    assert all(
        left_count <= 50 and right_count == 2 for _, left_count, right_count in hot
    )


@pytest.mark.parametrize("hot", ["false", "true", "key = 'a'"])
def test_scd2_intervals_are_independent_of_hot_key_predicate(spark, hot):
    rng = random.Random(1)
    rows, expected = [], []
    for key in "ab":
        values = [
            value
            for _ in range(40)
            for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 9])
        ]
        timeline = [
            (key, datetime(1969, 12, 31) + timedelta(minutes=17 * n), value)
            for n, value in enumerate(values)
        ]
        starts = [next(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        ends, previous = [row[1] for row in starts[1:]] + [None], [None] + [
            (row[2],) for row in starts
        ]
        expected += [
            (key, n + 1, time, ends[n], (value,), previous[n])
            for n, (_, time, value) in enumerate(starts)
        ]
        rows += timeline
    rng.shuffle(rows)
    observations_df = make_df(spark, "key string, time timestamp_ntz, value int", rows)
    assert (
        collect_sorted(
            build_scd2_intervals(observations_df, "key", "time", ["value"], F.expr(hot))
        )
        == expected
    )


def test_values_at_ranks(spark, either_size):
    rng = random.Random(2)
    groups = {
        n: sorted(rng.choice([0.0, 1.5, rng.uniform(-9, 9)]) for _ in range(n))
        for n in (1, 2, 7, 300)
    }
    df = make_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    ranks = {"least": F.lit(1), "third": F.ceil(F.col("n") / 3), "most": F.col("n")}
    result_df = values_at_ranks(
        df, ["key"], "value", F.floor("value"), ranks, spread_by="value"
    )
    expected = [
        (n, n, values[0], values[math.ceil(n / 3) - 1], values[-1])
        for n, values in groups.items()
    ]
    assert collect_sorted(result_df) == expected


def reference_hop_counts(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in {dst for src, dst in edges if src == node} - set(hops):
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def test_connected_components_of_chain_star_and_pair_graphs(spark, either_size):
    chain = [f"c{n}" for n in random.Random(3).sample(range(999), 40)]
    edges = [
        *zip(chain, chain[1:]),
        *(("", f"s{n}") for n in range(30)),
        ("p", "q"),
        ("q", "p"),
        ("loop", "loop"),
    ]
    members = defaultdict(set)
    for node, component in collect_sorted(
        graphs.connected_components(make_df(spark, "src string, dst string", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {"p", "q"},
        set(reference_hop_counts("", edges)),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_shortest_hops_handles_cycles_and_multiple_paths(spark, either_size):
    edges = [
        tuple(pair) for pair in ["ab", "bc", "cd", "de", "ad", "ca", "ee", "xy", "ab"]
    ]
    expected = sorted(
        (src, dst, hops)
        for src in "abcdex"
        for dst, hops in reference_hop_counts(src, edges).items()
        if hops
    )
    assert (
        collect_sorted(
            graphs.shortest_hops(make_df(spark, "src string, dst string", edges))
        )
        == expected
    )


def test_nearest_in_group_is_exact(spark, either_size):
    rng = random.Random(4)

    def make_points(group_sizes: dict[str, int], max_coordinate: int) -> list[tuple]:
        groups = Counter(group_sizes).elements()
        return [
            (n, group, *(float(rng.randint(0, max_coordinate)) for _ in "xyz"))
            for n, group in enumerate(groups)
        ]

    candidates = make_points({"huge": 900, "one": 1, "unsought": 5}, 40) + make_points(
        {"copies": 50}, 1
    )
    query_points = make_points({"huge": 200, "one": 3, "copies": 3, "lonely": 2}, 100)
    result_df = nearest_in_group(
        make_df(
            spark, "id int, kind string, x double, y double, z double", query_points
        ),
        make_df(
            spark, "other int, kind string, x double, y double, z double", candidates
        ),
        "id",
        "kind",
        ["x", "y", "z"],
        (0, 100),
    )
    results = collect_sorted(result_df)
    assert [row[0] for row in results] == [
        row[0] for row in query_points if row[1] != "lonely"
    ]
    for query_id, kind, neighbor_id, distance in results:
        distances = {
            row[0]: math.dist(row[2:], query_points[query_id][2:])
            for row in candidates
            if row[1] == kind
        }
        assert (
            distance == pytest.approx(distances[neighbor_id]) == min(distances.values())
        )
