"""Jobs that train, persist and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislemap.functions import text
from aislemap.learning import (
    classifier,
    click_model,
    clustering,
    position_bias,
    recommendation,
    segmentation,
    vocabulary,
)
from aislemap.operators import attribution, catalog, grading, scoring, sessions
from aislemap.operators.terms import RAW_TYPES, with_term_query
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.scratch import materialize
from aislemap.sources.warehouse import Warehouse


def query_category_classifier(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the text of clicked queries and predict a first-level category for every query."""
    facts = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    top_categories = grading.top_categories(
        facts.level_scores().filter("level = 'cate1'"), k=1
    )
    examples = (
        facts.viewed_terms.select("term_query")
        .distinct()
        .join(top_categories, "term_query", "left")
        .selectExpr("term_query", "term_query AS terms", "cate_id AS label")
    )
    return _train_and_evaluate(
        out, "query_classifier", examples, group="term_query"
    ).selectExpr(
        "term_query", "label AS label_id", "predicted AS predicted_id", "confidence"
    )


def title_category_classifier(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each product's leaf category from its title to find miscategorized products."""
    facts = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    examples = (
        catalog.filter_leaf_categories(
            catalog.active_products(facts.product), facts.levels
        )
        .selectExpr("id AS product_id", "cid AS label", "title")
        .distinct()
        .withColumn("terms", text.terms("title"))
    )
    return _train_and_evaluate(
        out, "title_classifier", examples, group="product_id"
    ).selectExpr(
        "product_id",
        "label AS cid",
        "title",
        "predicted AS predicted_cid",
        "confidence",
    )


def _train_and_evaluate(
    out: Warehouse, model_name: str, examples: DataFrame, group: str
) -> DataFrame:
    """Train a classifier and store it with its leave-one-group-out predictions and accuracy."""
    examples = materialize(examples)
    model = out.table(model_name).replace(classifier.train(examples))
    held_out = classifier.cross_predict(examples, group, model.read())
    predictions = out.table(f"{model_name}_predictions").replace(held_out).read()
    out.report(f"{model_name}_accuracy", classifier.accuracy(predictions))
    return predictions


def learned_word_segmentation(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Learn word boundaries from the external segmenter's output and segment every viewed keyword.

    Each keyword is segmented with itself and its spelling variants held out from training.
    """
    facts = BusinessDay(spark, data_dir, day)
    keywords = with_term_query(facts.impressions.select("key_word").distinct())
    segments = facts.window("query_segments").filter(
        f"raw_type = '{RAW_TYPES['query']}'"
    )
    labelled = materialize(
        segmentation.attach_labels(keywords.toDF("raw_text", "terms"), segments)
    )
    examples = segmentation.deduplicate_labels(labelled)
    model = (
        Warehouse(spark, out_dir)
        .table("word_lexicon")
        .replace(segmentation.train(examples))
    )
    words = segmentation.segment_held_out(examples, model.read())
    return labelled.join(words, "terms", "left").select("raw_text", "label", "words")


def position_bias_model(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate each item's attractiveness for a keyword, corrected for position bias."""
    slots = attribution.build_result_slots(
        BusinessDay(spark, data_dir, day).window("search_log")
    )
    attractiveness, examination = position_bias.fit_position_bias(slots)
    Warehouse(spark, out_dir).table("position_examination").replace(examination)
    return attractiveness


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a click probability model on item impressions and score the next day's results."""
    facts = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    model = click_model.train(
        attribution.build_result_slots(facts.window("search_log")),
        facts.item,
        keep=lambda name, df: out.table(f"click_model_{name}").replace(df).read(),
    )
    slots = (
        attribution.build_result_slots(facts.next_day_log).drop("n_slots").distinct()
    )
    scored = click_model.predict(slots, facts.item, model)
    predictions = out.table("click_probabilities").replace(scored).read()
    out.report("click_model_log_loss", click_model.log_loss(predictions, model))
    return predictions


def query_intent_clusters(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster queries into at most 20 intents by click distribution over second-level categories."""
    scores = BusinessDay(spark, data_dir, day).segmented_level_scores
    assignments, centroids = clustering.cluster_query_intents(scores)
    Warehouse(spark, out_dir).table("intent_centres").replace(centroids)
    return assignments


def query_item_recommendations(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend ten additional items per clicked keyword to supplement sparse search results."""
    out = Warehouse(spark, out_dir)
    edges = materialize(BusinessDay(spark, data_dir, day).click_edges)
    neighbours = out.table("item_neighbours").replace(
        recommendation.item_neighbours(edges)
    )
    popularity = out.table("item_popularity").replace(
        recommendation.item_popularity(edges)
    )
    return recommendation.recommend(edges, neighbours.read(), popularity.read())


def learned_term_weights(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Weight each word of a segmented query by how consistently it appears in clicked titles.

    The weights are also stored as a query dictionary, to be served in place of the segmenter's.
    """
    facts = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    queries, titles = _query_and_title_words(facts)
    clicked_titles = vocabulary.clicked_titles(
        facts.click_edges, queries, facts.item, titles
    )
    learned_weights = vocabulary.learn_term_weights(queries, clicked_titles)
    weights = out.table("learned_term_weights").replace(learned_weights).read()
    out.table("learned_dictionary").replace(
        vocabulary.build_weighted_dictionary(queries, weights, day)
    )
    return weights


def term_synonyms(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Map query words and brand names to synonyms so that their clicks can be aggregated.

    Returns one row per ``term``, with its ``synonym``, a ``score`` of at most 1, its support
    (``n_products``), its ``kind`` ('brand' or 'word') and its synonym group's ``canonical`` word.
    """
    facts = BusinessDay(spark, data_dir, day)
    queries, titles = _query_and_title_words(facts)
    clicked_titles = materialize(
        vocabulary.clicked_titles(facts.click_edges, queries, facts.item, titles)
    )
    substitutions = vocabulary.count_word_substitutions(
        sessions.query_reformulations(facts.impressions), queries
    )
    brand_names = materialize(vocabulary.learn_brand_names(titles, facts.item))
    brand_synonyms = vocabulary.learn_brand_synonyms(brand_names, titles).withColumn(
        "kind", lit("brand")
    )
    word_synonyms = vocabulary.learn_click_synonyms(clicked_titles, substitutions).join(
        brand_names, "term", "left_anti"
    )
    return vocabulary.with_canonical(
        brand_synonyms.unionByName(word_synonyms.withColumn("kind", lit("word")))
    )


def _query_and_title_words(facts: BusinessDay) -> tuple[DataFrame, DataFrame]:
    """Return each keyword's latest segmentation and the query words found in each title."""
    latest_terms = scoring.aggregate_keyword_terms(
        facts.window("query_segments"), weight_by_days=False
    )
    queries = materialize(latest_terms.select("key_word", "term_query"))
    return queries, materialize(vocabulary.title_words(facts.product, queries))
