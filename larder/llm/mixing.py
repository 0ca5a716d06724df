"""Document-level sampling and upsampling to give each source its target share of the word count."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import map_groups
from larder.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from larder.llm.rows import repeat_rows
from larder.llm.words import extract_words
from larder.operators.joins import lookup_join
from larder.operators.ranking import add_surrogate_key
from larder.runtime import materialize, union_by_name

type Weigher = Callable[[DataFrame], DataFrame]

UNITS_PER_BLOCK = 1024


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weigher:
    """Return a function that assigns weights by source name. A `None` key matches the null source."""
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default))
    )


def cycling_weights(weights: Sequence[float]) -> Weigher:
    """Return a function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_surrogate_key(
            sources, [F.asc_nulls_last("source")], "rank", after=-1
        )
        weight = F.lit([float(value) for value in weights])[
            F.col("rank") % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column that allocates `share` times the total `source_size` by `weight`.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed by
    weight until no source exceeds its cap. If all sources are capped, the mix is smaller than requested.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        num_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if num_capped <= prev_num_capped or next_words_per_weight is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight
        prev_num_capped = num_capped


def _sample_blocks(
    seed: tuple[int, int], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        rng = np.random.default_rng([*seed, abs(block["draw"][0].as_py())])
        row_counts = block["rows"].to_numpy().astype(float)
        balancing_vars = np.column_stack(
            [block["size"].to_numpy() * row_counts, row_counts]
        )
        inclusion_probs = run_flight_phase(
            block["chance"].to_numpy(), balancing_vars, rng
        )
        if block["blocks"][0].as_py() == 1:
            inclusion_probs = run_landing_phase(inclusion_probs, balancing_vars, rng)
        yield block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(inclusion_probs)
        )


def _draw_balanced_sample(units: DataFrame, seed: int) -> DataFrame:
    """Round each inclusion probability (`chance`) to 0 or 1, preserving expected words and rows per source.

    Each source is hash-partitioned into `blocks` that run the flight phase independently. Undecided
    units are merged into fewer blocks for the next iteration, and the landing phase runs once a
    source has a single block left (Chauvet, 2009).
    """
    decided = []
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    for iteration in count():
        units = units.withColumns(
            {"stratum": F.xxhash64("source"), "block": F.pmod("draw", "blocks")}
        )
        sample_fn = partial(_sample_blocks, (seed, iteration))
        sampled = materialize(
            map_groups(
                units,
                ["stratum", "block"],
                sample_fn,
                units.schema.toNullable(),
                order=["draw"],
            )
        )
        decided.append(sampled.filter(~is_undecided))
        units = sampled.filter(is_undecided).withColumn(
            "blocks", F.ceil(F.col("blocks") * MAX_LANDING_UNITS / UNITS_PER_BLOCK)
        )
        if not units.count():
            return union_by_name(decided)


def _document_key(doc_id: str, source: str, text: str) -> Column:
    """Build a document's composite join key. Structs compare equal in joins even with null fields."""
    return F.struct(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.xxhash64(text).alias("text_hash"),
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: Weigher,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute the number of `copies` of each document in the mix, using the cube method.

    The mix contains `share` times the corpus word count, allocated by `compute_source_targets`. A source
    with a target of 1.4 times its size contributes every document once, plus a balanced 40% sample.
    Its word and document counts are then within a few documents of their expected values, regardless
    of its size. The result doesn't depend on row order or partitioning.

    Returns one row per sampling `unit`, with its `doc_id`, `source`, `size` in words, and its source's
    `source_size` and `target`. Rows with the same id, source and text (null-safe) form one unit; `rows`
    counts them and `copies` applies to each. Null text has size 0, a null source is treated as its own
    source, and a source with no words or no weight contributes nothing. Empty input returns no rows,
    and other columns are ignored.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs a share of at least 0 and a limit of at least one epoch."
        )
    doc_sizes = docs.select(
        _document_key(doc_id, source, text).alias("unit"),
        F.size(extract_words(text)).cast("bigint").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy("unit", "size").agg(F.count("*").alias("rows"))
    )
    units = units.withColumn("source_key", F.struct("unit.source"))
    sources = units.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / UNITS_PER_BLOCK).alias("blocks"),
    )
    sources = materialize(sources.withColumn("source", F.col("source_key.source")))
    targets = compute_source_targets(weight_fn(sources), share, max_epochs)

    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    units = lookup_join(units, targets, ["source_key"], "inner", spread_by="unit").drop(
        "source_key"
    )
    units = units.withColumns(
        {
            "whole": F.floor(epochs),
            "chance": epochs % 1,
            "draw": F.xxhash64("unit", F.lit(seed)),
        }
    )
    copies = (F.col("whole") + F.col("chance").cast("bigint")).alias("copies")
    sampled = _draw_balanced_sample(units, seed)
    return sampled.select(
        "unit", "unit.doc_id", "source", "rows", "size", "source_size", "target", copies
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated by its `copies` from `plan_mix`."""
    keyed = docs.select(
        _document_key(doc_id, source, text).alias("unit"), F.struct("*").alias("row")
    )
    keyed = keyed.withColumn("task", F.spark_partition_id())
    copy_counts = plan.filter(F.col("copies") > 0).select("unit", "copies")
    matched = lookup_join(keyed, copy_counts, ["unit"], "inner", spread_by="task")
    return repeat_rows(matched.select("row", "copies"), "copies").select("row.*")
