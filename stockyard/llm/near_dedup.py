"""Near-duplicate detection: bottom-k sketches generate candidates, and the full shingle sets verify them.

1. Documents with the same shingle set are deduplicated into one node.
2. The nodes' sketch values form an inverted index, whose posting lists are merged into candidate buckets.
3. A task finds the edges within a tile, which is a whole bucket or two blocks of an oversized one.
4. In an oversized bucket, members that are still disconnected and survive exact pruning are compared with all others.
5. Connected components are computed from the edges.

Pairs exist only inside a task, which emits fewer edges than it has members. No posting list or bucket is truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockyard.functions.columns import nested_literal
from stockyard.llm.documents import (
    DOC_KEY,
    filter_kept_documents,
    doc_rank,
    text_bytes,
    text_hash,
    join_decisions,
)
from stockyard.llm.sketches import SimilarityConfig, find_spanning_edges
from stockyard.llm.tasks import map_groups, map_values
from stockyard.operators.components import connected_components
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize
from stockyard.sources.files import Staging

# Fixed weight added to each member's shingle count, so that the number of members per block is bounded too.
_MEMBER_WEIGHT = 256
# Minimum target number of members per block, regardless of text length.
_MIN_BLOCK_SIZE = 8
_SHINGLES_PER_SLICE = 1_000_000
_MULTIPLE_NODES = -1


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 32_768,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle forms one
    shingle. A null or wordless text has none and matches nothing. `component_id` is the smallest id in the connected
    component of similar texts, and that row is kept; if it is duplicated, exactly one copy is kept.

    `block_weight` is roughly the number of shingles per block. It bounds a task's work and does not change the result.
    """
    with Staging(docs.sparkSession) as staging:
        sketches = staging.keep(_compute_sketches(docs, config))
        nodes = staging.keep(_deduplicate_shingle_sets(sketches))
        members = staging.keep(
            _build_candidate_buckets(staging.keep(_build_inverted_index(nodes, config)))
        )
        candidate_keys = nodes.join(members, "node", "left_semi").select(
            "first.rank", "first.text_hash", "node"
        )
        texts = join_decisions(
            docs.select("doc_id", "text"), candidate_keys
        ).selectExpr("node", "binary(doc.text) AS text")
        texts = staging.keep(texts)

        block_counts = members.groupBy("bucket").agg(
            _required_block_count(block_weight).alias("n_blocks")
        )
        oversized_buckets = staging.keep(block_counts.filter("n_blocks > 2"))
        edges = staging.keep(
            _find_edges_in_tiles(
                _build_adjacent_tiles(
                    members.join(oversized_buckets, "bucket", "left")
                ),
                texts,
                config,
            )
        )
        components = connected_components(edges)
        if not oversized_buckets.isEmpty():
            candidates = _prune_candidates(
                staging,
                members.join(oversized_buckets, "bucket", "left_semi"),
                texts,
                components,
                config,
            )
            extra_edges = staging.keep(
                _find_edges_in_tiles(
                    _build_remaining_tiles(candidates, block_weight), texts, config
                )
            )
            components = (
                components
                if extra_edges.isEmpty()
                else connected_components(edges.union(extra_edges))
            )
        return materialize(_build_dedup_decisions(sketches, nodes, components))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per group that `find_near_duplicates` keeps, with its original columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        shingles = config.shingles(text)
        digest = xxh3_128_digest(shingles) if len(shingles) else None
        return len(shingles), digest, shingles[: config.sketch_size].copy()

    sketch_col = map_values(
        text_bytes(),
        lambda: compute_sketch,
        "n_shingles bigint, digest binary, sketch array<bigint>",
    )
    sketches = docs.select("doc_id", doc_rank(), text_hash(), sketch_col.alias("found"))
    return sketches.select(
        "doc_id", *DOC_KEY, "found.*", F.monotonically_increasing_id().alias("node")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, using the id of its `first` row as `node`."""
    aggregations = F.min(F.struct(*DOC_KEY, "node", "doc_id")).alias("first"), F.first(
        "sketch"
    ).alias("sketch")
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*aggregations)
        .select("*", "first.node")
    )


def _build_inverted_index(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the (`value`, `node`) postings of the inverted index.

    Prefix filtering: sketches that must share t values still overlap after each drops its t - 1 most frequent ones.
    This keeps boilerplate out of the index, along with every document that shares little else.
    """
    values = nodes.select(F.explode("sketch").alias("value"), "node", "n_shingles")
    shared_values = join_lookup(
        values, values.groupBy("value").count().filter("count > 1"), "value"
    )
    by_node = shared_values.groupBy("node", "n_shingles").agg(
        F.collect_list(F.struct("count", "value")).alias("values")
    )
    min_overlaps = config.least_overlaps
    min_overlap = F.get(
        nested_literal(min_overlaps, "array<int>"),
        F.least("n_shingles", F.lit(len(min_overlaps) - 1)).cast("int"),
    )
    prefix = F.slice(
        F.sort_array("values"),
        1,
        F.greatest(F.size("values") - min_overlap + 1, F.lit(0)),
    )
    return by_node.select(
        F.explode(prefix["value"]).alias("value"), "node", "n_shingles"
    )


def _build_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same minimum node, so near duplicates are compared once, not once per value."""
    posting_stats = postings.groupBy("value").agg(
        F.min("node").alias("bucket"), F.count("*").alias("length")
    )
    return (
        join_lookup(postings, posting_stats.filter("length > 1"), "value")
        .select("bucket", "node", "n_shingles")
        .distinct()
    )


def _required_block_count(block_weight: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed by a group's members, optionally filtered by `condition`."""
    weight = F.col("n_shingles") + _MEMBER_WEIGHT
    weight = weight if condition is None else F.when(condition, weight)
    return F.ceil(
        F.least(F.sum(weight) / block_weight, F.count(weight) / _MIN_BLOCK_SIZE)
    )


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks_col)


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per bucket, or one per pair of adjacent blocks if the bucket is oversized (`n_blocks` is set)."""
    block = _block_id("n_blocks")
    tiles = F.when(F.isnull("n_blocks"), F.array(F.lit(0))).otherwise(
        F.array(block, (block + 1) % F.col("n_blocks"))
    )
    return members.select(
        "bucket", "node", F.col("node").alias("component"), tiles.alias("tiles")
    )


def _prune_candidates(
    staging: Staging,
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the members, with their `component`, that share enough shingles to possibly match within their bucket.

    A heavily edited copy has too many unique shingles to be similar to any member of about its size. This
    exact bound avoids all-pairs comparison within a large cluster of loosely similar documents.
    """
    nodes = staging.keep(members.select("node", "n_shingles").distinct())
    unique_counts = _count_unique_shingles(
        texts.join(nodes, "node", "left_semi"),
        nodes.agg(F.sum("n_shingles")).first()[0],
        config,
    )
    node_stats = nodes.join(unique_counts, "node", "left").join(
        components, "node", "left"
    )
    node_stats = node_stats.selectExpr(
        "node",
        "coalesce(component, node) AS component",
        "n_shingles - coalesce(n_own, 0) AS n_shared",
    )
    size = F.col("n_shingles")
    shared = F.col("n_shared")
    members = staging.keep(
        members.join(node_stats, "node").filter(config.holds(shared, size + shared))
    )

    # Group sizes into bands 2% apart, which limits a bucket to about a thousand bands.
    bands = members.groupBy("bucket", F.floor(F.log(1.02, size))).agg(
        F.struct(F.min(size).alias("size"), F.max(shared).alias("shared")).alias("band")
    )
    with_bands = join_lookup(
        members,
        bands.groupBy("bucket").agg(F.collect_list("band").alias("bands")),
        "bucket",
    )
    can_match = F.exists(
        "bands",
        lambda band: config.holds(F.least(shared, band["shared"]), size + band["size"]),
    )
    return staging.keep(
        with_bands.filter(can_match).select("bucket", "node", "n_shingles", "component")
    )


def _count_unique_shingles(
    texts: DataFrame, n_shingles: int, config: SimilarityConfig
) -> DataFrame:
    """Count the shingles of each `node` that occur in no other text, as `n_own`."""
    n_slices = math.ceil(n_shingles / _SHINGLES_PER_SLICE)

    def resolve_owners(shingles: list, owners: list) -> tuple[np.ndarray, np.ndarray]:
        distinct, first_indices, counts = np.unique(
            np.concatenate(shingles), return_index=True, return_counts=True
        )
        return distinct, np.where(
            counts == 1, np.concatenate(owners)[first_indices], _MULTIPLE_NODES
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 1000)
            for batch in batches
            for start in range(0, len(batch), 1000)
        ):
            shingle_sets = [config.shingles(text.as_py()) for text in chunk["text"]]
            shingles, owners = resolve_owners(
                shingle_sets,
                [np.repeat(chunk["node"].to_numpy(), list(map(len, shingle_sets)))],
            )
            order = np.argsort(shingles % n_slices)
            slices, starts = np.unique(shingles[order] % n_slices, return_index=True)
            list_arrays = [
                pa.ListArray.from_arrays(np.r_[starts, len(order)], values[order])
                for values in (shingles, owners)
            ]
            yield pa.record_batch(
                [slices, *list_arrays], ["slice", "shingles", "owners"]
            )

    def count_unique(table: pa.Table) -> pa.Table:
        _, owners = resolve_owners(
            *(
                [chunk.flatten() for chunk in table[name].chunks]
                for name in ("shingles", "owners")
            )
        )
        return pa.table(
            list(np.unique(owners[owners != _MULTIPLE_NODES], return_counts=True)),
            ["node", "n_own"],
        )

    partitioned = texts.mapInArrow(
        partition_shingles, "slice bigint, shingles array<bigint>, owners array<bigint>"
    )
    partial_counts = partitioned.groupBy("slice").applyInArrow(
        count_unique, "node bigint, n_own bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n_own").alias("n_own"))


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that pair each member outside its bucket's largest component with every other member."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    members = join_lookup(members, largest_components, "bucket")
    is_outlier = F.col("component") != F.col("core")
    block_counts = members.groupBy("bucket").agg(
        _required_block_count(block_weight, is_outlier).alias("n_stray"),
        _required_block_count(block_weight, ~is_outlier).alias("n_core"),
    )
    n_outlier_blocks = F.col("n_stray")
    block = F.when(is_outlier, _block_id("n_stray")).otherwise(
        n_outlier_blocks + _block_id("n_core")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        n_outlier_blocks - 1 + F.when(is_outlier, F.col("n_core")).otherwise(0),
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.greatest(block, other) * n_outlier_blocks
        + F.least(block, other),
    )
    unresolved = join_lookup(
        members, block_counts.filter(n_outlier_blocks > 0), "bucket"
    )
    return unresolved.select("bucket", "node", "component", tiles.alias("tiles"))


def _find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edges (`a`, `b`) within all tiles. Texts are shuffled because they are smaller than shingle sets."""

    def find_edges(group: Iterator[dict]) -> Iterator[tuple[int, int]]:
        tile = list({row["node"]: row for row in group}.values())
        components = [row["component"] for row in tile]
        if len(set(components)) > 1:
            for i, j in find_spanning_edges(
                [config.shingles(row["text"]) for row in tile], components, config
            ):
                yield tile[i]["node"], tile[j]["node"]

    tile_members = texts.join(members, "node").select(
        "bucket", F.explode("tiles").alias("tile"), "node", "component", "text"
    )
    return map_groups(
        tile_members, ["bucket", "tile"], lambda: find_edges, "a bigint, b bigint"
    )


def _build_dedup_decisions(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = nodes.select("digest", "first", "node").join(components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    representatives = join_lookup(
        nodes,
        nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    return sketches.join(
        representatives.select("digest", "leader"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "leader IS NULL OR leader.node = node AS kept",
        "text_hash",
    )
