"""Model the click probability of an impression as base odds multiplied by a series of lifts.

Each lift is the ratio of a group's observed click odds to the odds predicted by earlier factors,
shrunk towards 1 for groups with little data. An unseen keyword, item or position has a lift of 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from aislemap.operators import catalog
from aislemap.operators.attribution import count_slots
from aislemap.operators.groups import join_groups
from aislemap.sources.scratch import materialize


@dataclass(frozen=True)
class Factor:
    """A model factor with one lift per value of ``keys`` and a prior weight in expected clicks."""

    name: str
    keys: tuple[str, ...]
    prior_clicks: int


FACTORS = (
    Factor("position", ("position",), prior_clicks=1),
    Factor("item", ("item_id",), prior_clicks=10),
    Factor("keyword_category", ("key_word", "cid"), prior_clicks=10),
    Factor("keyword_item", ("key_word", "item_id"), prior_clicks=20),
)

# Model table names: the base rate, followed by one lift table per factor.
PARTS = ("base", *(factor.name for factor in FACTORS))

# Cap predictions, since odds above 2 ** 53 would round to a probability of 1.
_MAX_PROBABILITY = math.nextafter(1, 0)


def train(
    slots: DataFrame,
    item: DataFrame,
    keep: Callable[[str, DataFrame], DataFrame] = lambda _, df: materialize(df),
) -> dict[str, DataFrame]:
    """Fit the ``PARTS`` in order. ``keep`` persists each one, since later parts depend on it."""
    counts = materialize(count_slots(slots, "key_word", "item_id", "position"))
    base_rate = "coalesce((1 + sum(n_clicked)) / (2 + sum(n_slots)), 0.5D) AS rate"
    model = {"base": keep("base", counts.selectExpr(base_rate))}

    def fit(factor: Factor, totals: DataFrame) -> DataFrame:
        prior = factor.prior_clicks
        odds = f"(({prior} + {{0}}) / ({prior} + (n_slots - {{0}})))".format
        lift = f"{odds('n_clicked')} / {odds('expected')} AS lift"
        model[factor.name] = keep(factor.name, totals.selectExpr(*factor.keys, lift))
        return model[factor.name]

    by_position, by_item, by_category, by_pair = FACTORS
    counts = counts.withColumn("chance", model["base"].scalar())
    counts = _apply_lifts(
        counts, by_position, fit(by_position, _aggregate_by_factor(counts, by_position))
    )
    # Join categories to the item lifts first, so the large pairs table is shuffled by item once.
    item_lifts = _with_category(
        fit(by_item, _aggregate_by_factor(counts, by_item)), item
    )
    pairs = _aggregate_by_factor(counts, by_pair).withColumn(
        "chance", expr("expected / n_slots")
    )
    pairs = materialize(_apply_lifts(pairs.drop("expected"), by_item, item_lifts))
    pairs = _apply_lifts(
        pairs, by_category, fit(by_category, _aggregate_by_factor(pairs, by_category))
    )
    fit(by_pair, pairs.withColumn("expected", expr("n_slots * chance")))
    return model


def predict(
    slots: DataFrame, item: DataFrame, model: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the predicted click ``probability``, strictly between 0 and 1."""
    scored = _with_category(slots, item).withColumn("chance", model["base"].scalar())
    for factor in FACTORS:
        scored = _apply_lifts(scored, factor, model[factor.name])
    return scored.select(
        *slots.columns, least("chance", lit(_MAX_PROBABILITY)).alias("probability")
    )


def log_loss(predictions: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the mean log loss of the model and of a constant base-rate baseline."""
    return predictions.withColumn("rate", model["base"].scalar()).selectExpr(
        "count(*) AS n_slots",
        "avg(-ln(if(clicked, probability, 1 - probability))) AS log_loss",
        "avg(-ln(if(clicked, rate, 1 - rate))) AS base_log_loss",
    )


def _aggregate_by_factor(df: DataFrame, factor: Factor) -> DataFrame:
    """Sum slots, clicks and ``expected`` clicks by the factor's keys."""
    return df.groupBy(*factor.keys).agg(
        expr("sum(n_slots * chance) AS expected"),
        *[F.sum(name).alias(name) for name in ("n_clicked", "n_slots")],
    )


def _with_category(df: DataFrame, item: DataFrame) -> DataFrame:
    grouped_items = catalog.valid_items(item).groupBy(col("id").alias("item"))
    return catalog.join_items(
        df, grouped_items.agg(F.min("cid").alias("cid")), "left"
    ).drop("item")


def _apply_lifts(df: DataFrame, factor: Factor, lifts: DataFrame) -> DataFrame:
    joined = join_groups(df, lifts, factor.keys, "left").fillna({"lift": 1.0})
    probability = expr("chance * lift / (chance * lift + 1 - chance)")
    return joined.withColumn("chance", probability).drop("lift")
