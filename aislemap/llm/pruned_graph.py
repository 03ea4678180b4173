"""Batched construction and search of a shard's proximity graph (Subramanya et al., 2019)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from aislemap.llm.arrays import concat_ranges

POINTS_PER_BATCH = 256
# A beam entry packs a squared distance's high bits, a node id and an expanded flag into a uint64.
NODE_BITS = 20
LOW_BITS_MASK = np.uint64((2 << NODE_BITS) - 1)
EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass
class Graph:
    """A proximity graph: ``points``, outgoing ``edges`` padded with -1, and search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, returning the ``width`` nearest nodes found and all expanded nodes.

        Each iteration expands the nearest unexpanded node in each query's beam, until none remain.
        """
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = True
        beams = np.full((len(queries), width), EMPTY_SLOT, np.uint64)
        active, expanded = np.arange(len(queries)), []
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            nodes = candidates[rows, columns]
            visited[active[rows], nodes] = True
            packed = np.full(candidates.shape, EMPTY_SLOT, np.uint64)
            distances = _squared_norms(self.points[nodes] - queries[active[rows]])
            packed[rows, columns] = distances.view(
                np.uint64
            ) & ~LOW_BITS_MASK | 2 * nodes.astype("u8")
            merged = np.sort(np.hstack([beams[active], packed]))[:, :width]
            beams[active] = merged
            unexpanded = merged & np.uint64(1) == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, nearest] |= np.uint64(1)
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = _unpack_node_ids(beams[active, nearest])
            candidates = self.edges[expanded[-1][active]]
        return _unpack_node_ids(beams), np.column_stack(expanded)


def build_graph(points: np.ndarray, degree: int, width: int, alpha: float) -> Graph:
    """Build a graph over distinct points, inserting them in batches that double in size.

    Each point's neighbours are selected from the nodes expanded while searching for it, starting
    from the point nearest the centroid. Extra entry points are added at the end so that every
    point is reachable.
    """
    if len(points) >= 1 << NODE_BITS:
        raise ValueError("too many points for one shard")
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    # Allocate extra slots for reverse edges to avoid pruning a node each time one is added.
    graph = Graph(points, np.full((len(points), 2 * degree), -1), np.array([medoid]))

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        for start in range(0, len(nodes), POINTS_PER_BATCH):
            batch_slice = slice(start, start + POINTS_PER_BATCH)
            neighbours = robust_prune(
                points, nodes[batch_slice], candidates[batch_slice], degree, alpha
            )
            graph.edges[nodes[batch_slice]] = np.hstack(
                [neighbours, np.full_like(neighbours, -1)]
            )

    def prune_above_degree(max_degree: int) -> None:
        overfull_nodes = np.flatnonzero(graph.edges[:, max_degree] >= 0)
        prune(overfull_nodes, graph.edges[overfull_nodes])

    order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), medoid)
    )
    n_inserted = 0
    while n_inserted < len(order):
        batch = order[n_inserted : n_inserted + min(n_inserted + 1, POINTS_PER_BATCH)]
        prune(batch, graph.search(points[batch], width)[1])
        _add_reverse_edges(graph.edges, batch)
        prune_above_degree(3 * degree // 2)
        n_inserted += len(batch)
    prune_above_degree(degree)
    edges = graph.edges[:, :degree]
    return Graph(points, edges, _find_entry_points(edges, medoid))


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours from each node's candidates.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    Candidates closer to the node than to any selected neighbour take priority, so edges within a
    dense cluster cannot displace the edges that lead out of it.
    """
    deltas = points[candidates] - points[nodes, None]
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    distances = np.einsum("ijj->ij", dot_products)
    dist_to_selected = np.where(candidates < 0, -np.inf, np.inf)
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        strict = dist_to_selected > distances
        relaxed = alpha**2 * dist_to_selected > distances
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        best = np.where(eligible, distances, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(eligible[rows, best], candidates[rows, best], -1)
        dist_to_best = (
            distances + distances[rows, best, None] - 2 * dot_products[rows, best]
        )
        dist_to_selected = np.minimum(dist_to_selected, dist_to_best)
        dist_to_selected[rows, best] = -np.inf
    return selected


def _add_reverse_edges(edges: np.ndarray, sources: np.ndarray) -> None:
    """Add a reverse edge for each outgoing edge of ``sources`` if its target has a free slot."""
    rows, columns = np.nonzero(edges[sources] >= 0)
    targets = edges[sources[rows], columns]
    order = np.argsort(targets, kind="stable")
    unique_targets, counts = np.unique(targets, return_counts=True)
    slots = concat_ranges((edges[unique_targets] >= 0).sum(axis=1), counts)
    in_bounds = slots < edges.shape[1]
    edges[targets[order][in_bounds], slots[in_bounds]] = sources[rows[order][in_bounds]]


def _find_entry_points(edges: np.ndarray, medoid: int) -> np.ndarray:
    visited = np.append(np.zeros(len(edges), bool), True)
    entry_points = []
    while not visited.all():
        entry_points.append(visited.argmin() if entry_points else medoid)
        frontier = entry_points[-1:]
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
    return np.array(entry_points)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _unpack_node_ids(packed: np.ndarray) -> np.ndarray:
    return np.where(
        packed == EMPTY_SLOT, -1, (packed & LOW_BITS_MASK).astype(np.int64) // 2
    )
