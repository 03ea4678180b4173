"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (2020).

Each iteration draws a new random node order, merges every node into the lowest-ranked node it is
known to be connected to, and rewrites the edges between the merged nodes. The graph shrinks by a
constant factor per iteration, regardless of its diameter. Each task runs union-find on one bounded
chunk of edges at a time, so a high-degree node's neighbours are never collected in one place.
"""

from __future__ import annotations

import random
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from aislemap.operators.groups import join_groups
from aislemap.sources.scratch import materialize

# Arrow batches per chunk: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the bigint edges ``a, b`` to its component's root: ``node, root``.

    Nodes with only a self-loop are omitted.
    """
    mappings = []
    edges = edges.filter("a != b").select("a", "b").distinct()
    for seed in count():
        candidates = _roots_within_chunks(edges.hint("rebalance"), seed)
        min_root = min_by("root", "place").alias("root")
        mapping = materialize(candidates.groupBy("node").agg(min_root))
        mappings.append(mapping)
        with_root_a = join_groups(edges, mapping.toDF("a", "root_a"), ["a"])
        edges = materialize(
            join_groups(with_root_a, mapping.toDF("b", "root_b"), ["b"])
            .filter("root_a != root_b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_groups(mapping, roots.toDF("root", "final"), ["root"], "left")
        roots = resolved.selectExpr("node", "coalesce(final, root) AS root")
    return roots


def _roots_within_chunks(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's lowest-ranked connected ``root`` per chunk, with its sort key ``place``."""
    # Multiplying by an odd number permutes the 64-bit integers.
    multiplier = np.int64(random.Random(seed).getrandbits(63) | 1)

    def find_roots(batches):
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            sort_keys, first_idx, ranks = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            links = ranks.reshape(2, -1)
            parent = np.arange(len(sort_keys))
            # Union-find: point each edge's larger root at the smaller one, then compress paths.
            while np.not_equal(*(roots := parent[links])).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[parent], "place": sort_keys[parent]}
            )

    return edges.mapInArrow(find_roots, "node bigint, root bigint, place bigint")
