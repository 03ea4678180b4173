"""Learn query term weights and synonyms from click data.

Terms come from a segmented query dictionary. A title contains a term if the term's tokens occur
consecutively, so titles do not need to be segmented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    xxhash64,
)

from aislemap.functions import text
from aislemap.operators.catalog import valid_items
from aislemap.operators.components import connected_components
from aislemap.operators.groups import join_groups, top_per_group, with_group_totals
from aislemap.operators.matching import find_phrases
from aislemap.operators.terms import RAW_TYPES, filter_usable_text
from aislemap.sources.scratch import materialize

# Prior strength, in clicks, for smoothing a term's per-query necessity towards its global rate.
PRIOR_CLICKS = 5

# A term is a brand name if at least this fraction of products with it in the title share a brand.
MIN_BRAND_PURITY = 0.75


def query_words(queries: DataFrame) -> DataFrame:
    """Return the distinct terms of each ``term_query``: ``term_query, position, term``."""
    words = "posexplode(array_distinct(array_remove(split(term_query, ' '), ''))) AS (place, term)"
    return (
        queries.select("term_query")
        .distinct()
        .selectExpr("term_query", words)
        .selectExpr("term_query", "place + 1 AS position", "term")
    )


def title_words(product: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the query terms found in any of a product's titles: ``product_id, title_words``."""
    vocabulary = query_words(queries).select("term").distinct()
    titles = (
        filter_usable_text(product.filter("id > 0"), "title")
        .selectExpr("id AS product_id", "title")
        .distinct()
        .select("product_id", text.tokens("title").alias("tokens"))
    )
    matches = find_phrases(titles, vocabulary.withColumn("phrase", text.terms("term")))
    return (
        matches.select("product_id", "term")
        .unionByName(titles.select("product_id"), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(collect_set("term").alias("title_words"))
    )


def clicked_titles(
    edges: DataFrame, queries: DataFrame, item: DataFrame, titles: DataFrame
) -> DataFrame:
    """Aggregate clicks by query and product, and add ``query_words`` and ``title_words``."""
    offers = valid_items(item).selectExpr("id AS item", "product_id").distinct()
    segmented = join_groups(
        edges, queries.select("key_word", "term_query"), ["key_word"]
    )
    clicks = (
        join_groups(segmented, offers, ["item"])
        .groupBy("term_query", "product_id")
        .agg(F.sum("n_clicks").alias("n_clicks"))
    )
    words = expr("array_distinct(array_remove(split(term_query, ' '), ''))")
    return join_groups(clicks, titles, ["product_id"]).withColumn("query_words", words)


def learn_term_weights(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Weight each query term by its term necessity (Zhao and Callan, 2010).

    Necessity is the probability that a clicked title contains the term. Per-query rates are
    smoothed towards the term's global rate, so queries without clicks also get weights. Returns
    ``term_query, position, term, n_clicks, n_matched, necessity, weight``; weights sum to 1.
    """
    term_clicks = clicks.withColumn("term", explode("query_words")).selectExpr(
        "term_query",
        "term",
        "n_clicks",
        "if(array_contains(title_words, term), n_clicks, 0) AS n_matched",
    )
    term_stats = (
        query_words(queries)
        .unionByName(term_clicks, allowMissingColumns=True)
        .groupBy("term_query", "term")
        .agg(
            F.min("position").alias("position"),
            expr("coalesce(sum(n_clicks), 0) AS n_clicks"),
            expr("coalesce(sum(n_matched), 0) AS n_matched"),
        )
    )
    global_rate = expr("(sum(n_matched) + 1) / (sum(n_clicks) + 2)")
    necessity = expr(
        f"(n_matched + {PRIOR_CLICKS} * overall) / (n_clicks + {PRIOR_CLICKS})"
    )
    return (
        with_group_totals(term_stats, ["term"], overall=global_rate)
        .withColumn("necessity", necessity)
        .withColumn(
            "weight", expr("necessity / sum(necessity) OVER (PARTITION BY term_query)")
        )
        .select(
            "term_query",
            "position",
            "term",
            "n_clicks",
            "n_matched",
            "necessity",
            "weight",
        )
    )


def build_weighted_dictionary(
    queries: DataFrame, weights: DataFrame, day: int
) -> DataFrame:
    """Format weights as a daily query dictionary partition in the external segmenter's schema."""
    pair = "struct(position, concat(term, ':', CAST(weight AS decimal(5, 4))) AS pair)"
    serialized_weights = weights.groupBy("term_query").agg(
        expr(f"array_join(sort_array(collect_list({pair})).pair, ' ') AS term_weights")
    )
    return join_groups(queries, serialized_weights, ["term_query"]).selectExpr(
        f"'{RAW_TYPES['query']}' AS raw_type",
        "'1' AS raw_info",
        "key_word AS raw_text",
        "term_query AS terms",
        "term_weights",
        f"{day:d}L AS pt",
    )


def learn_brand_names(
    titles: DataFrame, item: DataFrame, min_products: int = 2
) -> DataFrame:
    """Find title terms used mainly by a single brand: ``term, brand, n_products, purity``."""
    brands = (
        valid_items(item).filter("brand > 0").select("product_id", "brand").distinct()
    )
    term_brand_counts = (
        join_groups(brands, titles, ["product_id"])
        .selectExpr("brand", "explode(title_words) AS term")
        .groupBy("term", "brand")
        .count()
    )
    term_counts = (
        titles.selectExpr("explode(title_words) AS term").groupBy("term").count()
    )
    return (
        top_per_group(term_brand_counts, ["term"], [desc("count"), "brand"], 1)
        .selectExpr("term", "brand", "count AS n_products")
        .join(term_counts, "term")
        .selectExpr("term", "brand", "n_products", "n_products / count AS purity")
        .filter(f"n_products >= {min_products:d} AND purity >= {MIN_BRAND_PURITY}")
    )


def learn_brand_synonyms(brand_names: DataFrame, titles: DataFrame) -> DataFrame:
    """Map brand aliases to the brand's most frequent name: ``term, synonym, score, n_products``.

    Aliases substitute for each other, so a term that co-occurs in a title with a more frequent name
    of the same brand is treated as a product line and excluded.
    """
    title_terms = titles.selectExpr("product_id", "explode(title_words) AS term")
    rank_expr = "row_number() OVER (PARTITION BY product_id, brand ORDER BY n_products DESC, term)"
    product_lines = (
        join_groups(title_terms, brand_names, ["term"])
        .selectExpr("term", f"{rank_expr} AS place")
        .filter("place > 1")
    )
    primary_name = expr("min(struct(-n_products, term, purity))")
    return (
        with_group_totals(brand_names, ["brand"], main=primary_name)
        .filter("term != main.term")
        .join(product_lines.select("term").distinct(), "term", "left_anti")
        .selectExpr(
            "term",
            "main.term AS synonym",
            "purity * main.purity * n_products / (n_products + 1) AS score",
            "n_products",
        )
    )


def count_word_substitutions(
    reformulations: DataFrame, queries: DataFrame
) -> DataFrame:
    """Count visitors per single-term substitution, symmetrically: ``term, synonym, n_swaps``."""
    words = queries.selectExpr("key_word", "split(term_query, ' ') AS words")
    transitions = join_groups(
        reformulations, words.toDF("from_word", "before"), ["from_word"]
    )
    return (
        join_groups(transitions, words.toDF("to_word", "after"), ["to_word"])
        .selectExpr(
            "array_except(before, after) AS old",
            "array_except(after, before) AS new",
            "n_visitors",
        )
        .filter("size(old) = 1 AND size(new) = 1")
        .selectExpr(
            "stack(2, old[0], new[0], new[0], old[0]) AS (term, synonym)", "n_visitors"
        )
        .groupBy("term", "synonym")
        .agg(F.sum("n_visitors").alias("n_swaps"))
    )


def learn_click_synonyms(
    clicks: DataFrame,
    substitutions: DataFrame,
    min_support: int = 3,
    min_score: float = 0.3,
) -> DataFrame:
    """Map each query term to its best-scoring substitute in clicked titles.

    ``score`` is the cosine similarity between the clicked titles that lack the query term and those
    that add the title term. Terms that co-occur in queries are complementary and are excluded.
    Support is the number of products plus the visitors who substituted one term for the other.
    Returns ``term, synonym, score, n_products``.
    """
    missing = clicks.withColumn(
        "term", expr("explode(array_except(query_words, title_words))")
    )
    added = clicks.selectExpr(
        "explode(array_except(title_words, query_words)) AS synonym"
    )
    pairs = (
        missing.withColumn("synonym", explode("title_words"))
        .groupBy("term", "synonym")
        .agg(
            count("*").alias("n_both"),
            count_distinct("product_id").alias("n_products"),
            expr("avg(int(array_contains(query_words, synonym))) AS typed_together"),
        )
        .filter("typed_together < 0.05")
        .join(substitutions, ["term", "synonym"], "left")
        .filter(f"n_products + coalesce(n_swaps, 0) >= {min_support:d}")
    )
    for key, df in (("term", missing), ("synonym", added)):
        pairs = join_groups(
            pairs, df.groupBy(key).agg(count("*").alias(f"n_{key}")), [key]
        )
    scored = pairs.selectExpr(
        "term",
        "synonym",
        "n_both / sqrt((n_term + 1) * (n_synonym + 1)) AS score",
        "n_products",
    ).filter(f"score >= {min_score}")
    return top_per_group(scored, ["term"], [desc("score"), "synonym"], 1).drop("rank")


def with_canonical(synonyms: DataFrame) -> DataFrame:
    """Add ``canonical``, the term used to aggregate clicks for a connected component of synonyms.

    The canonical term is the synonym supported by the most products.
    """
    edges = materialize(
        synonyms.withColumns({"a": xxhash64("term"), "b": xxhash64("synonym")})
    )
    components = edges.join(
        connected_components(edges).withColumnRenamed("node", "a"), "a"
    )
    canonical = expr("min(struct(-n_products, synonym)).synonym")
    resolved = with_group_totals(components, ["root"], canonical=canonical)
    return resolved.select(*synonyms.columns, "canonical")
