"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from larder.runtime import materialize

BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 20_000
# Number of 64-bit words in a Bloom filter. At one row per word, the filter is small enough to broadcast.
FILTER_CELLS = 1 << 20

_MAX_HOT_KEYS = 4096
_HOT_KEY_SAMPLE_HITS = 50
_NUM_SALTS = 1024
_SHARDS_PER_TASK = 8


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        num_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        num_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        num_bytes = F.array_size(value) * 8
    elif isinstance(kind, ArrayType):
        num_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _estimate_bytes(item, kind.elementType),
        )
    else:
        return F.lit(8)
    return F.coalesce(num_bytes, F.lit(0)) + 8


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of `rows` is within `BROADCAST_BYTES`."""
    row_bytes = (
        sum(_estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema)
        + 16
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching keys with roughly `HOT_KEY_ROWS` rows or more, limited to the most frequent.

    Hot keys are detected from a sample. The predicate only affects partitioning, so false
    positives and false negatives do not change results.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    hot_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .where(F.col("count") >= HOT_KEY_ROWS * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else F.lit(False)
    )


def salt(is_hot: Column, spread_by: str) -> Column:
    """Return a salt that spreads hot keys across partitions. It is deterministic per row, so retries are safe."""
    return F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS))).otherwise(0)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to stored or materialized `rows` if they fit; otherwise leave them to be shuffled."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches on all columns of `keys`.

    Use this when `keys` is too large to broadcast: a bounded-size Bloom filter is broadcast instead.
    False positives increase as the filter fills, so the possible matches still need an exact join.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_CELLS))
    mask = F.lit(0)
    for shift in (40, 46, 52, 58):
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_cell"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(may_match).select(rows.columns), joined.where(
        ~may_match
    ).select(rows.columns)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key; `how` is 'inner', 'left', 'semi' or 'anti'.

    The lookup is broadcast if its measured size is small enough. Otherwise, hot keys are salted
    by the `spread_by` column, and only their lookup rows are replicated across the salts.
    `lookup` is read more than once, so it should be stored or materialized.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    is_hot = build_hot_key_predicate(rows, keys)
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0)))
    salted = rows.withColumn("_salt", salt(is_hot, spread_by))
    return salted.join(
        lookup.withColumn("_salt", salts).hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def sharded_cogroup(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    *,
    spread_by: str,
    shard_rows: int,
) -> DataFrame:
    """Cogroup two DataFrames and apply `func` to each shard of every key present in both.

    `few` must have a bounded number of rows per key. Each key's rows in `many` are split into shards
    of about `shard_rows`, and its rows in `few` are replicated to every shard. `many` is
    read twice, so it should be stored or materialized.
    """
    key_counts = materialize(many.groupBy(*keys).count())
    total_rows, max_key_rows = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_key_rows <= shard_rows:
        many, few = (rows.withColumn("_shards", F.lit(1)) for rows in (many, few))
    else:
        hot_keys = key_counts.select(
            *keys, F.ceil(F.col("count") / shard_rows).alias("_shards")
        ).where("_shards > 1")
        many = lookup_join(many, hot_keys, keys, "left", spread_by=spread_by).fillna(
            {"_shards": 1}
        )
        few = few.join(hot_keys, list(keys), "left").fillna({"_shards": 1})
    many = many.withColumn("_shard", F.pmod(F.xxhash64(spread_by), "_shards")).drop(
        "_shards"
    )
    few = few.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shards") - 1))
    ).drop("_shards")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def apply_to_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return arrow_schema.empty_table()
        result = func(left.drop_columns("_shard"), right.drop_columns("_shard"))
        return result.select(arrow_schema.names).cast(arrow_schema)

    # By default Spark sizes partitions by bytes, which is a poor proxy for the compute cost here.
    num_tasks = max(
        many.sparkSession.sparkContext.defaultParallelism,
        total_rows // (shard_rows * _SHARDS_PER_TASK),
    )
    # `toDF` gives `few` fresh column IDs, which a cogroup needs when both sides share lineage.
    many, few = (
        rows.repartition(num_tasks, *keys, "_shard")
        for rows in (many, few.toDF(*few.columns))
    )
    cogrouped = many.groupBy(*keys, "_shard").cogroup(few.groupBy(*keys, "_shard"))
    return cogrouped.applyInArrow(apply_to_shard, schema.toNullable())
