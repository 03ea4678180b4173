"""Exact Jaccard similarity join on word shingles, using blocked sparse matrix multiplication.

Pairwise document overlaps are the product of the incidence matrix and its transpose. Bounds
derived from the set sizes determine which blocks need to be computed:

1. Pruning: drop single-entry columns, which contribute to no overlap. A row whose remaining
   fraction of shingles is below the threshold cannot match. Deduplicate the pruned rows.
2. Prefix filtering (Bayardo, Ma and Srikant, 2007): matching rows share a column in their prefixes,
   the rarest few columns of each. Each such column is assigned a leader, and rows are grouped by it.
3. Verification: split each leader's rows into blocks. A task multiplies two blocks and emits only
   a link count and one connected row for each row, never the full list of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from aislemap.llm.arrays import from_lists, lengths_to_offsets, to_lists
from aislemap.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from aislemap.llm.counting import map_with_corpus_counts
from aislemap.llm.incidence import ShingleSets, overlap_counts, shingle_sets
from aislemap.llm.runtime import materialise_and_free_shuffles
from aislemap.operators.components import connected_components
from aislemap.operators.groups import join_groups, partition_by

ROWS_PER_BLOCK = 1500
ENTRIES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class _Threshold:
    """Minimum similarity as the integer ratio ``above / below``; works on arrays and columns."""

    above: int
    below: int

    def links(self, overlap, size_a, size_b):
        """Return whether sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.above + self.below) >= (size_a + size_b) * self.above

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-size * self.above // self.below)


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id, n_shingles, component_id, n_links`` per row.

    Each document is a set of ``width``-word shingles, or a single shingle if it has fewer words.
    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit
    hash. Two rows are linked if their Jaccard similarity is at least ``threshold``. ``n_links``
    counts a row's links, and ``component_id`` is the smallest id in its connected component.

    A text that is null or has no words has an empty set and no links. Each row is a separate
    document, so duplicate rows link to each other. Null ids sort last. The cost is linear in the
    number of exact duplicates, but quadratic in the size of a group of distinct near-duplicates.
    """
    return _components(docs, threshold, width).selectExpr(
        "doc.doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "doc")
    duplicate_keys = (
        _components(docs, threshold, width)
        .filter("doc != first")
        .select("doc")
        .toDF(key_col)
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _components(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, ``n_links`` and canonical key ``first``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    bound = _Threshold(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())
    shingled_docs = map_with_corpus_counts(
        select_keyed_texts(docs),
        octet_length("text") / 6,
        partial(shingle_sets, width),
        partial(_reduce_to_shared_shingles, bound),
        f"doc {DOCUMENT_KEY}, size bigint, digest binary, prefix_size int, shared array<bigint>",
    )
    min_doc_key = F.min(struct(col("doc.doc_id").isNull().alias("unnamed"), "doc"))
    nodes = materialise_and_free_shuffles(
        shingled_docs.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "prefix_size")
        .agg(
            count("*").alias("copies"),
            min_doc_key.alias("own"),
            first("shared").alias("shared"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = materialise_and_free_shuffles(
        partition_by(_assign_block_pairs(nodes), "leader", "low", "high")
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda block_pair: _link_block_pair(bound, block_pair),
            "a bigint, b bigint, n_links bigint",
        )
    )
    return join_groups(
        shingled_docs, _resolve_node_components(nodes, links, bound), ["digest"], "left"
    ).selectExpr(
        "doc",
        "size AS n_shingles",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first.doc, doc) AS first",
    )


def _reduce_to_shared_shingles(
    bound: _Threshold, block: pa.Table, sets: ShingleSets, counts: np.ndarray
) -> pa.Table:
    """Return each row's ``shared`` shingles, rarest first, and their ``digest``.

    Rows with too few shared shingles to match get an empty list and a null digest.
    """
    sizes = np.diff(sets.offsets)
    shared_idx = np.flatnonzero(counts > 1)
    offsets = shared_idx.searchsorted(sets.offsets)
    prefix_sizes = np.diff(offsets) - bound.least_overlap(sizes) + 1
    is_candidate = (prefix_sizes > 0) & (sizes > 0)
    digests = [None] * len(block)
    shared_shingles = [np.empty(0, np.int64)]
    for row in np.flatnonzero(is_candidate):
        key_idx = shared_idx[offsets[row] : offsets[row + 1]]
        shared_shingles.append(
            sets.keys[key_idx[np.argsort(counts[key_idx], kind="stable")]].view(
                np.int64
            )
        )
        digests[row] = xxh3_128_digest(
            shared_shingles[-1].tobytes(), seed=int(sizes[row])
        )
    return pa.table(
        {
            "doc": block["doc"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix_size": prefix_sizes.astype(np.int32),
            "shared": to_lists(
                np.concatenate(shared_shingles),
                lengths_to_offsets(np.diff(offsets) * is_candidate),
            ),
        }
    )


def _assign_block_pairs(nodes: DataFrame) -> DataFrame:
    """Replicate each node to every block pair ``(leader, low, high)`` it belongs to."""
    prefixes = nodes.selectExpr(
        "node", "size", "explode(slice(shared, 1, prefix_size)) AS shingle"
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("leader"), count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    memberships = materialise_and_free_shuffles(
        join_groups(prefixes, leaders, ["shingle"])
        .groupBy("node", "size")
        .agg(sort_array(collect_set("leader")).alias("leaders"))
    )
    blocks_needed = greatest(
        count("*") / ROWS_PER_BLOCK, F.sum("size") / ENTRIES_PER_BLOCK
    )
    block_counts = (
        memberships.select("size", explode("leaders").alias("leader"))
        .groupBy("leader")
        .agg(ceil(blocks_needed).alias("n_blocks"))
    )
    members = memberships.select(
        "node", "leaders", posexplode("leaders").alias("i", "leader")
    )
    block_assignments = (
        join_groups(members, block_counts, ["leader"])
        .selectExpr("*", "pmod(xxhash64(node), n_blocks) AS block")
        .selectExpr(
            "node", "leader", "block", "n_blocks", "slice(leaders, 1, i) AS met_under"
        )
    )
    return (
        block_assignments.join(nodes.select("node", "size", "copies", "shared"), "node")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .drop("n_blocks", "partner")
    )


def _link_block_pair(bound: _Threshold, block_pair: pa.Table) -> pa.Table:
    """Return each linked node ``a`` with its link count and component root ``b`` in this pair."""
    node, size, copies, block, low, high = (
        block_pair[name].to_numpy()
        for name in ("node", "size", "copies", "block", "low", "high")
    )
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)

    def count_overlaps(name: str) -> np.ndarray:
        return overlap_counts(
            from_lists(block_pair[name].take(left)),
            from_lists(block_pair[name].take(right)),
        )

    # Overlap is bounded by the smaller set size. Count a pair only under its first common leader.
    adjacency = bound.links(
        np.minimum(size[left, None], size[right]), size[left, None], size[right]
    )
    adjacency &= (left[:, None] != right) & (count_overlaps("met_under") == 0)
    row_mask = adjacency.any(axis=1)
    col_mask = adjacency.any(axis=0)
    left, right, adjacency = (
        left[row_mask],
        right[col_mask],
        adjacency[row_mask][:, col_mask],
    )
    if adjacency.size:
        adjacency &= bound.links(
            count_overlaps("shared"), size[left, None], size[right]
        )

    n_links = np.zeros(len(block_pair), np.int64)
    n_links[left], n_links[right] = adjacency @ copies[right], copies[left] @ adjacency
    root, prev_root = np.arange(len(block_pair)), None
    while not np.array_equal(root, prev_root):
        prev_root = root.copy()
        for src, dst, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            min_root = np.where(edges, root[dst], len(block_pair)).min(
                axis=1, initial=len(block_pair)
            )
            np.minimum.at(root, root[src], min_root)
            root[src] = np.minimum(root[src], min_root)
        root = root[root]
    return pa.table({"a": node, "b": node[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _resolve_node_components(
    nodes: DataFrame, links: DataFrame, bound: _Threshold
) -> DataFrame:
    """Return each linked node's ``digest``, ``n_links`` and canonical document ``first``."""
    external_link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("outside")
    )
    # Rows merged into the same node overlap in exactly their shared shingles.
    n_shared = col("prefix_size") - 1 + ceil(col("size") * bound.above / bound.below)
    n_internal_links = when(
        bound.links(n_shared, col("size"), col("size")), col("copies") - 1
    )
    linked_nodes = materialise_and_free_shuffles(
        nodes.join(external_link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("n_links", zeroifnull(n_internal_links) + zeroifnull("outside"))
        .filter("n_links > 0")
        .selectExpr("digest", "n_links", "own", "coalesce(root, node) AS root")
    )
    canonical_docs = linked_nodes.groupBy("root").agg(F.min("own").alias("first"))
    return join_groups(linked_nodes, canonical_docs, ["root"]).select(
        "digest", "n_links", "first"
    )
