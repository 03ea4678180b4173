"""Approximate nearest neighbour search by Euclidean distance, using sharded robust-pruned graphs.

Input rows have ``vec_id`` and ``embedding`` columns. They are hash-partitioned into shards of
bounded size, so clusters and duplicate vectors do not cause skew. Each query searches every shard,
and the per-shard top results are merged.

Vectors that are null, empty or zero, contain null or non-finite values, or have a null id are
dropped. Rows are deduplicated on id and vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    count,
    expr,
    lit,
    size,
    zeroifnull,
)

from aislemap.llm.arrays import (
    Ragged,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from aislemap.llm.pruned_graph import POINTS_PER_BATCH, Graph, build_graph
from aislemap.llm.runtime import materialise_and_free_shuffles, ship_library
from aislemap.operators.groups import partition_by, top_per_group

QUERIES_PER_BLOCK = 16_384
INDEX_SCHEMA = (
    "dimension int, shard bigint, node int, vec_ids array<bigint>, embedding array<double>, "
    "edges array<int>, is_entry boolean"
)


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index with one row per node of each shard's graph. It can be saved directly.

    Identical vectors in a shard share one node with multiple ``vec_ids``. Each node has at most
    ``degree`` ``edges``, selected from the nodes expanded by a beam search of width ``beam_width``.
    Raising ``alpha`` above 1 makes pruning less aggressive. Larger shards reduce query cost because
    there are fewer to search, but need a wider beam for the same recall.
    """
    if min(shard_size, degree, beam_width, alpha) < 1:
        raise ValueError("shard_size, degree, beam_width and alpha must be at least 1")
    ship_library(vectors.sparkSession)
    valid = _filter_valid_vectors(vectors)
    n_shards = ceil(count("*") / shard_size).alias("n_shards")
    sharded = valid.join(
        broadcast(valid.groupBy("dimension").agg(n_shards)), "dimension"
    )
    sharded = sharded.withColumn(
        "shard", expr("pmod(xxhash64(vec_id, embedding), n_shards)")
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = _embedding_matrix(shard)
        _, first_rows, inverse = np.unique(
            points, axis=0, return_index=True, return_inverse=True
        )
        # Number nodes by their minimum id so that distance ties resolve to the smaller id.
        first_rows, nodes = np.unique(first_rows[inverse.ravel()], return_inverse=True)
        graph = build_graph(points[first_rows], degree, beam_width, alpha)
        ids = shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
        node_ids = np.arange(len(first_rows), dtype=np.int32)
        edge_mask = graph.edges >= 0
        columns = {
            name: shard[name].take(first_rows)
            for name in ("dimension", "shard", "embedding")
        }
        columns["node"], columns["is_entry"] = node_ids, np.isin(
            node_ids, graph.entries
        )
        columns["vec_ids"] = to_lists(ids, lengths_to_offsets(np.bincount(nodes)))
        columns["edges"] = to_lists(
            np.int32(graph.edges[edge_mask]), lengths_to_offsets(edge_mask.sum(axis=1))
        )
        return pa.table(columns)

    shards = partition_by(sharded, "dimension", "shard").groupBy("dimension", "shard")
    return materialise_and_free_shuffles(
        shards.applyInArrow(build_shard_index, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    ``score`` is the exact double-precision distance, with ties broken by the smaller id. If
    ``exclude_self`` is set, a query never matches its own id. Results for queries with the same id
    are merged into one ranking.
    """

    def find_candidates(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
        return graph.search(query_vectors, max(beam_width, 2 * k))[0][:, : 2 * k]

    return _search_shards(index, queries, k, exclude_self, find_candidates)


def scan_index(
    index: DataFrame, queries: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Run an exact, brute-force version of ``search_index`` as ground truth for recall."""

    def find_candidates(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
        distances = (
            np.square(graph.points - query).sum(axis=1) for query in query_vectors
        )
        return np.array([np.argsort(row, kind="stable")[: 2 * k] for row in distances])

    return _search_shards(index, queries, k, exclude_self, find_candidates)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    hit_rate = coalesce(avg(zeroifnull("hit")), lit(1.0))
    return exact.join(hits, ["query_id", "vec_id"], "left").agg(hit_rate).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
        .distinct()
        .withColumn("dimension", size("embedding"))
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool,
    find_candidates: Callable[[Graph, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run ``find_candidates`` on each (shard, query block) pair and keep the top ``k`` per query."""
    ship_library(index.sparkSession)
    queries = materialise_and_free_shuffles(_filter_valid_vectors(queries))
    n_blocks = ceil(count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
    shards = index.groupBy("dimension").agg(F.max("shard").alias("last_shard"))
    # Small enough to broadcast: one row per dimension.
    grid = broadcast(
        queries.groupBy("dimension").agg(n_blocks).join(shards, "dimension")
    )
    replicated_nodes = index.join(grid, "dimension").selectExpr(
        *index.columns, "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    replicated_queries = queries.join(grid, "dimension").selectExpr(
        "vec_id",
        "embedding",
        "dimension AS visited_dimension",
        "explode(sequence(0L, last_shard)) AS visited_shard",
        "pmod(xxhash64(vec_id, embedding), n_blocks) AS visited_block",
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(shard) and len(query_block)):
            return pa.table({})
        shard = shard.sort_by("node")
        graph = _shard_to_graph(shard)
        node_vec_ids = from_lists(shard["vec_ids"])
        results = []
        for batch in query_block.to_batches(POINTS_PER_BATCH):
            candidates = find_candidates(graph, _embedding_matrix(batch))
            results.append(
                _rerank_candidates(
                    graph, node_vec_ids, batch, candidates, k, exclude_self
                )
            )
        return pa.concat_tables(results)

    index_keys = ["dimension", "shard", "block"]
    query_keys = [f"visited_{key}" for key in index_keys]
    shard_results = (
        partition_by(replicated_nodes, *index_keys)
        .groupBy(*index_keys)
        .cogroup(partition_by(replicated_queries, *query_keys).groupBy(*query_keys))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top_per_group(shard_results, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _rerank_candidates(
    graph: Graph,
    node_vec_ids: Ragged,
    queries: pa.RecordBatch,
    nodes: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return the top ``k`` vector ids among each query's candidate ``nodes`` by exact distance."""
    all_ids, offsets = node_vec_ids
    rows, columns = np.nonzero(nodes >= 0)
    nodes = nodes[rows, columns]
    scores = np.sqrt(
        np.square(graph.points[nodes] - _embedding_matrix(queries)[rows]).sum(axis=1)
    )
    # A node's ids tie on distance, so take the first k, plus one in case of a self-match.
    n_ids = np.minimum(np.diff(offsets)[nodes], k + 1)
    rows = np.repeat(rows, n_ids)
    scores = np.repeat(scores, n_ids)
    ids = all_ids[concat_ranges(offsets[nodes], n_ids)]
    query_ids = queries["vec_id"].to_numpy()[rows]
    order = np.lexsort((ids, scores, rows))
    if exclude_self:
        order = order[ids[order] != query_ids[order]]
    order = order[np.arange(len(order)) - rows[order].searchsorted(rows[order]) < k]
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores}).take(order)


def _shard_to_graph(shard: pa.Table) -> Graph:
    targets, offsets = from_lists(shard["edges"])
    degrees = np.diff(offsets)
    edges = np.full((len(shard), max(degrees.max(), 1)), -1)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = targets
    return Graph(
        _embedding_matrix(shard), edges, np.flatnonzero(shard["is_entry"].to_numpy())
    )


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_lists(table["embedding"])[0].reshape(len(table), -1)
