"""Aggregation of feature votes per text and label.

A common feature votes for nearly every label, so joining it to each of its texts would shuffle
texts x labels values. Instead, texts are hash-partitioned into blocks of bounded size, each block
receives one copy of each feature it needs, and votes are summed in NumPy in small batches of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislemap.operators.groups import join_groups
from aislemap.session import task_count
from aislemap.sources.scratch import materialize

# Target number of (text, feature) rows per block, and of votes per batch.
BLOCK_ROWS = 200_000
_VOTES_PER_BATCH = 100_000


@dataclass(frozen=True)
class VoteBatch:
    """Votes for a batch of complete texts, one per label of each ``asked`` row's feature.

    ``row``, ``label`` and ``value`` have one element per vote, sorted by row and label. ``label``
    indexes into the ascending ``labels``, and ``text`` holds each row's index into ``text_ids``.
    """

    asked: pa.Table
    text: np.ndarray
    text_ids: pa.ChunkedArray
    labels: np.ndarray
    row: np.ndarray
    label: np.ndarray
    value: np.ndarray

    def sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return a text-by-label matrix of summed ``weights``, or of vote counts if omitted."""
        n_texts = len(self.text_ids)
        n_labels = len(self.labels)
        flat_idx = (self.text * n_labels)[self.row] + self.label
        return np.bincount(flat_idx, weights, n_texts * n_labels).reshape(
            n_texts, n_labels
        )

    def values_less(self, column: str) -> np.ndarray:
        """Return ``value`` minus the map ``column``'s entry for each vote's row and label."""
        sizes, map_labels, map_values = _flatten_maps(self.asked[column])
        n_labels = len(self.labels)
        label_idx = np.searchsorted(self.labels, map_labels).clip(max=n_labels - 1)
        lookup_keys = np.repeat(np.arange(len(sizes)), sizes) * n_labels + label_idx
        vote_keys = self.row * n_labels + self.label
        vote_idx = np.searchsorted(vote_keys, lookup_keys).clip(max=len(vote_keys) - 1)
        is_match = (vote_keys[vote_idx] == lookup_keys) & (
            self.labels[label_idx] == map_labels
        )
        values = self.value.copy()
        values[vote_idx[is_match]] -= map_values[is_match]
        return values


def aggregate_votes(
    text_features: DataFrame,
    model: DataFrame,
    score_fn: Callable[[VoteBatch], list],
    schema: str,
) -> DataFrame:
    """Apply ``score_fn`` to the votes of all texts with a known feature, and return its columns.

    ``text_features`` has ``text_id, feature``. ``model`` has one row per ``feature``, with a
    non-empty ``by_label`` map. Extra columns from both reach ``score_fn`` in ``VoteBatch.asked``.
    """
    text_features = materialize(text_features)
    n_blocks = max(
        math.ceil(text_features.count() / BLOCK_ROWS),
        task_count(text_features.sparkSession),
    )
    block = pmod(xxhash64("text_id"), lit(n_blocks)).alias("block")
    block_model = join_groups(
        text_features.select(block, "feature").distinct(), model, ["feature"]
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_block(rows: pa.Table, features: pa.Table) -> pa.Table:
        tables = [
            pa.table(score_fn(batch), schema=arrow_schema)
            for batch in _iter_vote_batches(rows, features)
        ]
        return pa.concat_tables([arrow_schema.empty_table(), *tables]).combine_chunks()

    # Both sides derive from ``text_features``, so re-alias columns to avoid ambiguous references.
    rows, features = (
        df.toDF(*df.columns).repartition(n_blocks, "block").groupBy("block")
        for df in (text_features.select(block, "*"), block_model)
    )
    return rows.cogroup(features).applyInArrow(aggregate_block, schema)


def _iter_vote_batches(rows: pa.Table, features: pa.Table) -> Iterator[VoteBatch]:
    if not rows.num_rows or not features.num_rows:
        return
    sizes, labels, values = _flatten_maps(features["by_label"])
    labels, label_idx = np.unique(labels, return_inverse=True)
    order = np.argsort(
        np.repeat(np.arange(len(sizes)), sizes) * len(labels) + label_idx
    )
    label_idx = label_idx[order]
    values = values[order]
    offsets = np.cumsum(sizes) - sizes

    rows = rows.append_column(
        "place", pc.index_in(rows["feature"], features["feature"])
    )
    rows = rows.filter(rows["place"].is_valid()).sort_by("text_id")
    for name in features.drop_columns(["block", "feature", "by_label"]).column_names:
        rows = rows.append_column(name, features[name].take(rows["place"]))
    feature_idx = rows["place"].to_numpy()
    text_idx = (
        rows["text_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )

    text_bounds = _run_bounds(text_idx)
    text_costs = np.add.reduceat(sizes[feature_idx], text_bounds[:-1]) + len(labels)
    batch_bounds = _run_bounds(np.cumsum(text_costs) // _VOTES_PER_BATCH)
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch = slice(text_bounds[start], text_bounds[end])
        n_votes = sizes[feature_idx[batch]]
        row_idx = np.repeat(np.arange(len(n_votes)), n_votes)
        entry_idx = (
            np.arange(len(row_idx))
            + (offsets[feature_idx[batch]] - np.cumsum(n_votes) + n_votes)[row_idx]
        )
        ids = rows["text_id"].take(text_bounds[start:end])
        yield VoteBatch(
            rows[batch],
            text_idx[batch] - start,
            ids,
            labels,
            row_idx,
            label_idx[entry_idx],
            values[entry_idx],
        )


def _flatten_maps(maps: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each map's size (0 for null), and the concatenated keys and values of all maps."""
    entry_type = pa.struct([maps.type.key_field, maps.type.item_field])
    lists = maps.combine_chunks().cast(pa.list_(entry_type))
    keys, values = (
        array.to_numpy(zero_copy_only=False) for array in lists.flatten().flatten()
    )
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64), keys, values


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.r_[0, np.flatnonzero(np.diff(sorted_values)) + 1, len(sorted_values)]
