"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize
from stockyard.sources.files import Staging

# Maximum number of Arrow batches of edges that a task processes at once, to bound its memory use.
_BATCHES_PER_CHUNK = 100
# Target number of edges per task. The more edges a task processes together, the fewer iterations are needed.
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a representative node of its `component`.

    Self-loops are ignored. Each iteration ranks the nodes randomly and merges every node into the lowest-ranked node
    reachable within any task. The graph shrinks by a constant factor per iteration regardless of its shape, so even
    a long chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    with Staging(edges.sparkSession) as staging:
        mappings: list[DataFrame] = []
        edges = staging.keep(_normalize_edges(edges))
        while n_edges := edges.count():
            coalesced = edges.coalesce(math.ceil(n_edges / _EDGES_PER_TASK))
            mappings.append(
                staging.keep(_choose_merge_targets(coalesced, seed=len(mappings)))
            )
            edges = staging.keep(
                _normalize_edges(
                    _remap_nodes(
                        _remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                    )
                )
            )
        # Later iterations have fewer nodes, so composing the mappings in reverse processes the fewest rows.
        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            components = _remap_nodes(mapping, "component", components)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[node_indices] = np.concatenate([table["rank_a"], table["rank_b"]])
            rank_order = np.argsort(ranks)
            (a, b), root = np.argsort(rank_order)[node_indices].reshape(
                2, -1
            ), np.arange(len(ranks))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch({"node": nodes, "reached": nodes.take(root)})

    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots = ranked.mapInArrow(
        find_local_components, edges.toDF("node", "reached").schema
    )
    return local_roots.groupBy("node").agg(
        F.min_by("reached", F.xxhash64(F.lit(seed), "reached")).alias("component")
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target from `mapping`, if it has one."""
    joined = df.join(mapping.toDF(column, "target"), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(df.columns)
