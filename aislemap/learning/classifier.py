"""A text classifier in which unigrams and bigrams vote for the labels they co-occur with.

The model is a table of counts. Training is one aggregation, and because a text's own counts can
be subtracted exactly, leave-one-out predictions cost no more than regular ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, expr, lit

from aislemap.functions.text import digest
from aislemap.operators.groups import join_groups
from aislemap.operators.votes import VoteBatch, aggregate_votes

# Pseudo-count added to every feature's total to avoid overconfidence in rare features.
SMOOTHING = 2

# A constant feature added to every text. Its counts are the label frequencies.
_PRIOR_FEATURE = ""


def train(examples: DataFrame) -> DataFrame:
    """Train on ``terms, label`` rows. Return each ``feature``, its label ``counts`` and ``total``."""
    return _count_labels_by_feature(examples)


def predict(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` (its vote share) to distinct rows of ``terms``.

    Texts with no informative feature get the most frequent label. Label frequency also breaks ties.
    """
    empty_counts = create_map().cast("map<bigint, bigint>")
    features = _extract_text_features(texts).withColumns(
        {"own_counts": empty_counts, "own_total": lit(0)}
    )
    return _with_predictions(texts, features, model)


def cross_predict(examples: DataFrame, group_col: str, model: DataFrame) -> DataFrame:
    """Make leave-one-group-out predictions for the examples that ``model`` was trained on."""
    own_counts = _count_labels_by_feature(examples, group_col).toDF(
        group_col, "feature", "own_counts", "own_total"
    )
    features = join_groups(
        _extract_text_features(examples, group_col),
        own_counts,
        [group_col, "feature"],
        "left",
    )
    return _with_predictions(examples, features, model)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a one-row summary of prediction accuracy on the labelled rows."""
    return predictions.selectExpr(
        "count(label) AS n_labelled",
        "count_if(predicted = label) AS n_correct",
        "try_divide(count_if(predicted = label), count(label)) AS accuracy",
    )


def _explode_features() -> Column:
    """Emit a row per distinct unigram and bigram, plus the prior. Han bigrams approximate words."""
    bigrams = "regexp_extract_all(terms, '(?<![^ ])(?=([^ ]+ [^ ]+))', 1)"
    features = (
        f"array_union(split(terms, ' '), array_append({bigrams}, '{_PRIOR_FEATURE}'))"
    )
    return explode(expr(features)).alias("feature")


def _count_labels_by_feature(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Count labels per feature. Each ``counts`` map has at most one entry per label."""
    return (
        examples.filter("label IS NOT NULL")
        .select(*group_cols, "label", _explode_features())
        .groupBy(*group_cols, "feature", "label")
        .count()
        .groupBy(*group_cols, "feature")
        .agg(
            expr("map_from_entries(collect_list(struct(label, count))) AS counts"),
            F.sum("count").alias("total"),
        )
    )


def _extract_text_features(texts: DataFrame, *extra_cols: str) -> DataFrame:
    return texts.withColumn("text_id", digest(*texts.columns)).select(
        "text_id", *extra_cols, _explode_features()
    )


def _with_predictions(
    texts: DataFrame, features: DataFrame, model: DataFrame
) -> DataFrame:
    label_type = model.schema["counts"].dataType.keyType.simpleString()
    schema = f"text_id binary, predicted {label_type}, confidence double"
    predictions = aggregate_votes(
        features, model.withColumnRenamed("counts", "by_label"), _winners, schema
    )
    keyed_texts = texts.withColumn("text_id", digest(*texts.columns))
    return keyed_texts.join(predictions, "text_id", "left").drop("text_id")


def _winners(votes: VoteBatch) -> list:
    """Select each text's label by summing squared label shares, excluding held-out counts."""
    features = votes.asked
    counts = votes.values_less("own_counts").clip(min=0)
    is_prior = pc.equal(features["feature"], _PRIOR_FEATURE).to_numpy()
    total = (
        features["total"].to_numpy() - features["own_total"].fill_null(0).to_numpy()
    ).clip(min=1)
    scores = votes.sums(
        (counts / np.where(is_prior, np.inf, total + SMOOTHING)[votes.row]) ** 2
    )
    priors = votes.sums(counts / np.where(is_prior, total, np.inf)[votes.row])

    rounded = np.rint(scores * 1e9)
    best_idx = np.where(
        rounded == rounded.max(axis=1, keepdims=True), priors, -1
    ).argmax(axis=1)
    total_votes = scores.sum(axis=1)
    confidence = np.divide(
        scores.max(axis=1), total_votes, priors.max(axis=1), where=total_votes > 0
    )
    valid_idx = np.flatnonzero(confidence)
    return [
        votes.text_ids.take(valid_idx),
        votes.labels[best_idx[valid_idx]],
        confidence[valid_idx],
    ]
