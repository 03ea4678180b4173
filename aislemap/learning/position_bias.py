"""Position-based click model (PBM): a click requires an examined position and an attractive item.

Both probabilities are fitted by expectation-maximisation (EM), following Chuklin, Markov and
de Rijke, "Click Models for Web Search" (2015). Attractiveness is stored in the ``appeal`` column.

Given the examination probability of each position, keyword-item pairs are independent. The slots
are therefore shuffled once into one row per pair, and each iteration is a single pass with no
join. Each task recomputes attractiveness from the examination probabilities of all previous
iterations, which is cheaper than persisting it and keeps the tasks stateless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aislemap.operators.attribution import count_slots
from aislemap.sources.scratch import materialize

_INITIAL_PROBABILITY = 0.5

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def fit_position_bias(
    slots: DataFrame, iterations: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Fit the model to result slots.

    Returns ``key_word, item_id, n_slots, n_clicked, appeal`` and ``position, examination``.
    """
    pairs = materialize(
        count_slots(slots, "key_word", "item_id", "position")
        .groupBy("key_word", "item_id")
        .agg(
            F.sum("n_slots").alias("n_slots"),
            F.sum("n_clicked").alias("n_clicked"),
            expr(
                "sort_array(collect_list(struct(position, n_slots, n_clicked))) AS cells"
            ),
        )
    )
    # Most pairs were shown once or twice, so there are far fewer distinct patterns than pairs.
    patterns = materialize(pairs.groupBy("cells").count())
    max_position = patterns.selectExpr(
        "coalesce(max(array_max(cells.position)), 0)"
    ).first()[0]
    history = [np.full(max_position + 1, _INITIAL_PROBABILITY)]
    positions = np.zeros(0, dtype=np.int32)
    for _ in range(iterations):
        run_e_step, _ = _make_batch_mappers(history)
        estimates = (
            patterns.mapInArrow(run_e_step, "position int, seen double, n_slots double")
            .groupBy("position")
            .agg(expr("(1 + sum(seen)) / (2 + sum(n_slots)) AS examination"))
            .collect()
        )
        positions = np.array([row.position for row in estimates], dtype=np.int32)
        examination = np.full(max_position + 1, _INITIAL_PROBABILITY)
        examination[positions] = [row.examination for row in estimates]
        history = [*history, examination]

    _, add_attractiveness = _make_batch_mappers(history)
    attractiveness = pairs.mapInArrow(
        add_attractiveness, pairs.drop("cells").schema.add("appeal", "double")
    )
    position_bias = pa.table(
        {"position": positions, "examination": history[-1][positions]}
    )
    return attractiveness, slots.sparkSession.createDataFrame(position_bias)


def _make_batch_mappers(history: list[np.ndarray]) -> tuple[BatchMapper, BatchMapper]:
    """Build the batch mappers as closures, so executors do not need this package installed."""

    def recompute_estimates(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        cells = batch.column("cells")
        pair_idx = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
        position, impressions, clicks = (
            field.to_numpy() for field in cells.flatten().flatten()
        )
        non_clicks = impressions - clicks
        pair_impressions = np.bincount(pair_idx, impressions)
        attractiveness = np.full(len(cells), _INITIAL_PROBABILITY)
        for examination in history[:-1]:
            e = examination[position]
            a = attractiveness[pair_idx]
            attracted = clicks + non_clicks * a * (1 - e) / (1 - e * a)
            attractiveness = (1 + np.bincount(pair_idx, attracted)) / (
                2 + pair_impressions
            )
        e = history[-1][position]
        a = attractiveness[pair_idx]
        return (
            attractiveness,
            pair_idx,
            position,
            impressions,
            clicks + non_clicks * e * (1 - a) / (1 - e * a),
        )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_positions = len(history[0])
        n_examined = np.zeros(n_positions)
        n_slots = np.zeros(n_positions)
        for batch in batches:
            _, pair_idx, position, impressions, examined = recompute_estimates(batch)
            weights = batch.column("count").to_numpy()[pair_idx]
            n_examined += np.bincount(position, weights * examined, n_positions)
            n_slots += np.bincount(position, weights * impressions, n_positions)
        observed = np.flatnonzero(n_slots).astype(np.int32)
        yield pa.record_batch(
            {
                "position": observed,
                "seen": n_examined[observed],
                "n_slots": n_slots[observed],
            }
        )

    def add_attractiveness(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("cells").append_column(
                "appeal", pa.array(recompute_estimates(batch)[0])
            )

    return run_e_step, add_attractiveness
