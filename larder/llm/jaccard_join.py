"""Find all documents with similar word n-gram sets using MinHash LSH.

1. Documents with identical sets collapse into one node, so exact duplicates add no further cost.
2. Nodes are shuffled on their band hashes. Nodes that share a bucket are candidates.
3. In large groups of near-duplicates, the nodes close to the centre form a core, which is linked as a whole.
4. Candidates are partitioned into blocks of bounded size, co-locating near-duplicates. Two blocks that share
   a bucket but not a core form a tile, which is joined to their texts and verified on the full shingle sets.

Each pair belongs to one tile, however many bands it shares, and pairs are only emitted as rows on
request. Only near-duplicates outside a core incur a cost that grows with the size of their group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import as_lists, map_groups, slice_text_batches
from larder.llm.crowds import find_cores
from larder.llm.minhash import Banding, count_shared_shingles, build_shingle_sets
from larder.llm.words import text_or_empty
from larder.operators.graphs import component_roots, connected_components
from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.runtime import materialize, create_empty_df, write_and_read

NODES_PER_BLOCK = 400
# When sizing blocks, a text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 1500
_NO_CORE = 0

type _Summary = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], dict]


def _sketch_batches(
    n: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], n)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "buckets": as_lists(
                    banding.buckets(shingle_sets).ravel(),
                    np.full(len(shingle_sets), banding.bands),
                ),
            }
        )


def _verify(
    n: int, threshold: float, summarize: _Summary, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in tiles:
        shingle_sets = build_shingle_sets(tile["text"], n)
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        intersection_sizes = count_shared_shingles(shingle_sets, left, right)
        jaccard = intersection_sizes / (
            set_sizes[left, None] + set_sizes[right] - intersection_sizes
        )
        # Rows are sorted by block, so left < right keeps cross-block pairs and deduplicates pairs within a block.
        rows, columns = np.nonzero((jaccard >= threshold) & (left[:, None] < right))
        if len(rows):
            yield pa.record_batch(
                summarize(tile, left[rows], right[columns], jaccard[rows, columns])
            )


def _to_pairs(
    tile: pa.RecordBatch, one: np.ndarray, other: np.ndarray, jaccard: np.ndarray
) -> dict:
    endpoints = tile["node"].to_numpy()[np.stack([one, other])]
    return {
        "doc_id": endpoints.min(axis=0),
        "other_id": endpoints.max(axis=0),
        "jaccard": jaccard,
    }


def _to_link_counts(
    tile: pa.RecordBatch, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> dict:
    """Return each linked node's number of similar documents and its connected component root within the tile."""
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(one, doc_counts[other], len(nodes)) + np.bincount(
        other, doc_counts[one], len(nodes)
    )
    roots = component_roots(len(nodes), one, other)
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[roots[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def _deduplicate_by_id(rows: DataFrame, *tie_break: Column) -> DataFrame:
    return top_k_per_key(rows, ["doc_id"], ["text_hash", *tie_break], 1, "place").drop(
        "place"
    )


def _find_hot_buckets(nodes: DataFrame) -> DataFrame:
    """Find the home buckets that need multiple blocks, with their number of `blocks` and nodes (`crowd_size`)."""
    n_blocks = F.ceil(F.sum("weight") / NODES_PER_BLOCK).alias("blocks")
    bucket_sizes = nodes.groupBy("home").agg(n_blocks, F.count("*").alias("crowd_size"))
    return materialize(bucket_sizes.filter(F.col("blocks") > 1))


def _assign_block_pairs(nodes: DataFrame) -> DataFrame:
    """Assign each node to a `block` and return one row per `partner` block it must be compared with."""
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    nodes = lookup_join(
        nodes, _find_hot_buckets(nodes), ["home"], "left", spread_by="node"
    )
    nodes = nodes.select("node", "copies", "core", block, "buckets")
    entries = nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    # The bands of near-duplicates repeatedly span the same blocks, so merge those buckets into one span.
    spans = entries.select("bucket", "block").distinct().groupBy("bucket")
    spans = spans.agg(F.bit_xor("block").alias("span"), F.count("*").alias("blocks"))
    spans = materialize(spans.filter(F.col("blocks") > 1).drop("blocks"))
    span_nodes = materialize(
        lookup_join(entries, spans, ["bucket"], "inner", spread_by="node")
        .drop("bucket")
        .distinct()
    )

    # Compute partners per core rather than per node, so same-core blocks are filtered out before the join fans out.
    blocks = span_nodes.select(
        "span", F.col("block").alias("partner"), F.col("core").alias("partner_core")
    ).distinct()
    needs_check = (F.col("core") == _NO_CORE) | (F.col("core") != F.col("partner_core"))
    partners = (
        blocks.join(span_nodes.select("span", "core").distinct(), "span")
        .filter(needs_check)
        .drop("partner_core")
    )
    cross_block = lookup_join(
        span_nodes, materialize(partners), ["span", "core"], "inner", spread_by="node"
    ).drop("span")
    same_block = (
        nodes.filter(F.col("core") == _NO_CORE)
        .drop("buckets")
        .withColumn("partner", F.col("block"))
    )
    return cross_block.unionByName(same_block).drop("core").distinct()


def _count_core_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(F.col("core") != _NO_CORE)
    cores = materialize(
        members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
    )
    members = lookup_join(members, cores, ["core"], "inner", spread_by="node")
    return members.select(
        "node", "root", (F.col("documents") - F.col("copies")).alias("links")
    )


class JaccardJoin:
    """Similarity self-join of `docs` whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Bands are sized so that a pair exactly at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. There are no false positives. Case and whitespace are
    normalized, and texts are never truncated. A text with fewer than `n` words matches only its
    duplicates; a null or empty text matches nothing.

    Rows with the same id are deduplicated, keeping the text with the lowest hash. Rows with a null
    id are excluded from matching. Empty input gives empty results, and other columns are ignored.
    `docs` is read more than once and should be materialized.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        n: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        if n < 1:
            raise ValueError(f"A shingle needs at least one word, not {n}.")
        self.banding = Banding.for_recall(threshold, recall)
        self._n, self._threshold = n, threshold
        key_cols = [
            F.col(doc_id).cast("bigint").alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
        ]
        self._rows = docs.select(*key_cols, F.struct("*").alias("row"))
        self._texts = docs.select(*key_cols, text_or_empty(text).alias("text")).filter(
            F.col("doc_id").isNotNull()
        )
        sketches = self._texts.mapInArrow(
            partial(_sketch_batches, n, self.banding),
            "doc_id bigint, text_hash bigint, fingerprint binary, n_shingles bigint, buckets array<bigint>",
        )
        self._sketches = write_and_read(_deduplicate_by_id(sketches))
        representative = F.min(
            F.struct(F.col("doc_id").alias("node"), "n_shingles", "buckets")
        )
        by_fingerprint = self._sketches.filter(F.col("n_shingles") > 0).groupBy(
            "fingerprint"
        )
        nodes = by_fingerprint.agg(
            representative.alias("first"), F.count("*").alias("copies")
        )
        self._nodes = write_and_read(nodes.select("fingerprint", "copies", "first.*"))

    def _candidates(self) -> DataFrame:
        """Return the nodes that share a bucket, with their shared `buckets` and their `home` bucket.

        `home` is the lowest node id within two bucket hops, so near-duplicates usually get the same value,
        while chains of loosely related texts don't merge into one group.
        """
        weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE).alias("weight")
        entries = self._nodes.select(
            "node", "copies", weight, F.explode("buckets").alias("bucket")
        )
        shared_buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("near"), F.count("*").alias("size")
        )
        shared_buckets = materialize(
            shared_buckets.filter(F.col("size") > 1).drop("size")
        )
        entries = lookup_join(
            entries, shared_buckets, ["bucket"], "inner", spread_by="node"
        )
        entries = materialize(
            entries.withColumn("near", F.min("near").over(Window.partitionBy("node")))
        )
        home_buckets = materialize(
            entries.groupBy("bucket").agg(F.min("near").alias("home"))
        )
        return materialize(
            lookup_join(entries, home_buckets, ["bucket"], "inner", spread_by="node")
            .groupBy("node", "copies", "weight")
            .agg(F.min("home").alias("home"), F.collect_list("bucket").alias("buckets"))
        )

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        candidate_ids = nodes.select(F.col("node").alias("doc_id"), "home")
        texts = _deduplicate_by_id(
            lookup_join(
                self._texts, candidate_ids, ["doc_id"], "inner", spread_by="text_hash"
            )
        )
        return materialize(texts.select(F.col("doc_id").alias("node"), "home", "text"))

    def _cores(self, nodes: DataFrame, texts: DataFrame, pairwise: bool) -> DataFrame:
        hot_buckets = _find_hot_buckets(nodes)
        if not hot_buckets.count():
            return create_empty_df(nodes.sparkSession, "node bigint, core bigint")
        members = lookup_join(
            texts, hot_buckets.drop("blocks"), ["home"], "inner", spread_by="node"
        )
        cores = find_cores(members, self._n, self._threshold, pairwise=pairwise)
        return cores.select("node", F.xxhash64("home").alias("core"))

    def _verified(
        self, nodes: DataFrame, texts: DataFrame, summarize: _Summary, schema: str
    ) -> DataFrame:
        tiles = materialize(_assign_block_pairs(nodes)).join(
            texts.drop("home").hint("merge"), "node"
        )
        tiles = tiles.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        verify = partial(_verify, self._n, self._threshold, summarize)
        return map_groups(
            tiles, ["low", "high"], verify, schema, order=["block", "node"]
        )

    def _classes(self, count_links: bool) -> DataFrame:
        """Cluster the documents. Disabling `count_links` gives the same clusters faster but may overcount `n_links`."""
        nodes = self._candidates()
        texts = self._texts_of(nodes)
        nodes = nodes.join(
            self._cores(nodes, texts, pairwise=count_links), "node", "left"
        )
        nodes = materialize(
            nodes.withColumn("home", F.coalesce("core", "home")).fillna(
                {"core": _NO_CORE}
            )
        )
        verified_links = self._verified(
            nodes, texts, _to_link_counts, "node bigint, root bigint, links bigint"
        )
        all_links = materialize(verified_links.union(_count_core_links(nodes)))

        components = materialize(
            connected_components(all_links.select("node", "root").toDF("src", "dst"))
        )
        class_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("class_id"))
        )
        linked_nodes = lookup_join(
            components, class_ids, ["component"], "inner", spread_by="node"
        ).join(all_links.groupBy("node").agg(F.sum("links").alias("links")), "node")
        node_attributes = self._nodes.join(linked_nodes, "node", "left").select(
            "fingerprint",
            F.coalesce("class_id", "node").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        return self._with_nodes(
            materialize(node_attributes.filter(F.col("n_links") > 0))
        ).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def _with_nodes(self, node_attributes: DataFrame) -> DataFrame:
        documents = self._sketches.select("doc_id", "fingerprint")
        return lookup_join(
            documents, node_attributes, ["fingerprint"], "left", spread_by="doc_id"
        )

    def representatives(self) -> DataFrame:
        """Map each `doc_id` to its `representative_id`, the lowest id with an identical n-gram set."""
        duplicates = self._nodes.filter(F.col("copies") > 1).select(
            "fingerprint", "node"
        )
        return self._with_nodes(duplicates).select(
            "doc_id", F.coalesce("node", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as `doc_id`, a greater `other_id` and `jaccard`."""
        nodes = self._candidates().withColumn("core", F.lit(_NO_CORE))
        return self._verified(
            nodes,
            self._texts_of(nodes),
            _to_pairs,
            "doc_id bigint, other_id bigint, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` and `n_links`, the number of documents similar to it.

        Each cluster is a connected component of the similarity graph, and `class_id` is its lowest document id.
        """
        return self._classes(count_links=True)

    def deduplicated(self) -> DataFrame:
        """Return the row with the lowest id in each cluster, with all its columns. Rows with a null id are kept."""
        retained_ids = (
            self._classes(count_links=False)
            .filter(F.col("doc_id") == F.col("class_id"))
            .select("doc_id")
        )
        has_id = F.col("doc_id").isNotNull()
        retained_rows = _deduplicate_by_id(self._rows.filter(has_id)).join(
            retained_ids, "doc_id", "semi"
        )
        return retained_rows.unionByName(self._rows.filter(~has_id)).select("row.*")
