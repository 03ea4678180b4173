"""Token-based matching of queries to other queries, brands, categories and titles.

Joins on a token fan out by at most the number of categories, except in ``count_title_matches``,
which looks each query up by its rarest token.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    ln,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    split,
    transform,
)

from aislemap.functions import text
from aislemap.functions.log_fields import IMPRESSION_SURFACE, SearchSurface
from aislemap.operators.catalog import active_products, filter_leaf_categories
from aislemap.operators.events import extract_surface_events
from aislemap.operators.groups import (
    join_groups,
    partition_by,
    top_per_group,
    with_group_totals,
)
from aislemap.operators.terms import filter_usable_text, with_term_query
from aislemap.operators.votes import VoteBatch, aggregate_votes
from aislemap.sources.scratch import materialize

# Maximum size of a title's token list that is included inline in each of its postings.
CARRIED_BYTES = 256

# Maximum number of unused title terms to broadcast and filter out before the shuffle.
SKIPPED_TERMS = 10_000


def viewed_queries(impressions: DataFrame) -> DataFrame:
    """Return the distinct normalised queries, ``term_query``, with at least one impression."""
    keywords = impressions.select("key_word").distinct()
    return with_term_query(keywords).select("term_query").distinct()


def spelling_variants(impressions: DataFrame) -> DataFrame:
    """Find keywords that normalise to the same query, with the most viewed one as ``canonical``."""
    spellings = with_term_query(
        impressions.groupBy("key_word").agg(count("*").alias("show_pv"))
    )
    grouped = with_group_totals(
        spellings,
        ["term_query"],
        canonical=expr("min(struct(-show_pv, key_word)).key_word"),
        n_spellings=count("*"),
        total_pv=F.sum("show_pv"),
    )
    return grouped.filter("n_spellings > 1").selectExpr(
        "key_word",
        "term_query",
        "canonical",
        "n_spellings",
        "show_pv",
        "show_pv / total_pv AS share",
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find every occurrence of a ``phrase`` as consecutive ``tokens`` of a text.

    The result has both inputs' columns, with ``tokens`` replaced by the match's 1-based ``start``
    and ``length``. At each token, only the lengths of phrases that begin with it are checked.
    """
    other_cols = [name for name in texts.columns if name != "tokens"]
    first_tokens = phrases.selectExpr(
        "substring_index(phrase, ' ', 1) AS opening",
        "size(split(phrase, ' ')) AS length",
    ).distinct()
    max_length = first_tokens.agg(F.max("length")).scalar()
    positions = (
        texts.selectExpr("*", "posexplode(tokens) AS (place, opening)")
        .withColumn("start", expr("place + 1"))
        .select(
            *other_cols,
            "start",
            "opening",
            F.slice("tokens", "start", max_length).alias("ahead"),
        )
    )
    spans = (
        join_groups(positions, first_tokens, ["opening"])
        .filter("length <= size(ahead)")
        .selectExpr(
            *other_cols,
            "start",
            "length",
            "array_join(slice(ahead, 1, length), ' ') AS phrase",
        )
    )
    return join_groups(spans, phrases, ["phrase"])


def split_brand_queries(queries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Split each query that contains a brand into its longest, leftmost alias and the ``rest``."""
    phrases = aliases.groupBy(text.terms("brand_name").alias("phrase")).agg(
        F.min("brand_id").alias("brand_id"),
        count_distinct("brand_id").alias("n_brands"),
    )
    tokens = split("term_query", " ")
    best_match = (
        "min(struct(-length, start, length, phrase, brand_id, n_brands)) AS best"
    )
    return (
        find_phrases(queries.withColumn("tokens", tokens), phrases)
        .groupBy("term_query")
        .agg(expr(best_match))
        .select("term_query", "best.*", tokens.alias("tokens"))
        .selectExpr(
            "term_query",
            "phrase AS alias_terms",
            "brand_id",
            "n_brands",
            """concat_ws(' ', slice(tokens, 1, start - 1),
                              slice(tokens, start + length, size(tokens))) AS rest""",
        )
    )


def match_category_names(
    queries: DataFrame, category: DataFrame, k: int = 3
) -> DataFrame:
    """Return each query's top ``k`` category names by cosine similarity of IDF-weighted tokens."""
    category_terms = (
        filter_usable_text(category.filter("id > 0 AND status = 1"), "name")
        .select(col("id").alias("cate_id"), explode(text.tokens("name")).alias("term"))
        .distinct()
    )
    n_categories = category_terms.agg(count_distinct("cate_id")).scalar()
    squared_idf = F.pow(ln((n_categories + 1) / expr("coalesce(df, 0) + 1")) + 1, 2)
    inverted_index = (
        category_terms.withColumn("df", expr("count(*) OVER (PARTITION BY term)"))
        .withColumn("square", squared_idf)
        .withColumn("name_size", expr("sum(square) OVER (PARTITION BY cate_id)"))
        .groupBy("term", "df")
        .agg(expr("collect_list(struct(cate_id, name_size)) AS holders"))
    )
    similarities = (
        _join_term_stats(queries, inverted_index)
        .withColumn("square", squared_idf)
        .withColumn("query_size", expr("sum(square) OVER (PARTITION BY term_query)"))
        .selectExpr("term_query", "query_size", "square", "inline(holders)")
        .groupBy("term_query", "cate_id")
        .agg(expr("round(sum(square / sqrt(query_size * name_size)), 6) AS similarity"))
    )
    ranked = top_per_group(
        similarities, ["term_query"], [desc("similarity"), "cate_id"], k
    )
    return ranked.select("term_query", "rank", "cate_id", "similarity")


def term_category_affinity(product: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute each title term's affinity to each leaf: ``term, cid, n_products, share, lift``.

    Products are deduplicated before their titles are tokenised, so each term needs only a counter
    per leaf, and no task holds a row per product and term.
    """
    titles = collect_set("title").alias("titles")
    listings = active_products(product).groupBy("id", "cid").agg(titles)
    title_terms = array_distinct(flatten(transform("titles", text.tokens)))
    counts = (
        listings.select("cid", explode(title_terms).alias("term"))
        .groupBy("term", "cid")
        .agg(count("*").alias("n_products"))
    )
    # Joining to the leaves before aggregating would shuffle all products of a leaf to one task.
    pairs = filter_leaf_categories(counts, levels).withColumn(
        "share", expr("n_products / sum(n_products) OVER (PARTITION BY term)")
    )
    # In both windows, a partition has at most one row per leaf.
    sizes = filter_leaf_categories(
        listings.groupBy("cid").agg(count("*").alias("size")), levels
    )
    leaf_fractions = sizes.selectExpr("cid", "size / sum(size) OVER () AS fraction")
    return pairs.join(leaf_fractions, "cid", "left").selectExpr(
        *pairs.columns, "share / fraction AS lift"
    )


def predict_categories_by_affinity(
    queries: DataFrame, affinity: DataFrame, k: int = 3
) -> DataFrame:
    """Return each query's top ``k`` leaves by the mean affinity share of its distinct tokens."""

    def select_candidates(votes: VoteBatch) -> list:
        """Select the leaves that could rank in a query's top ``k`` after scores are rounded."""
        n_terms = np.empty(len(votes.text_ids))
        n_terms[votes.text] = votes.asked["n_terms"].to_numpy()
        n_matched = votes.sums()
        means = np.where(
            n_matched > 0, votes.sums(votes.value) / n_terms[:, None], -np.inf
        )
        kth = -min(max(k, 1), len(votes.labels))
        cutoff = np.partition(means, kth, axis=1)[:, [kth]] - 2e-8
        query, leaf = indices = np.nonzero((means >= cutoff) & (n_matched > 0))
        return [
            votes.text_ids.take(query),
            votes.labels[leaf],
            means[indices],
            n_matched[indices],
        ]

    leaf_shares = affinity.groupBy(col("term").alias("feature")).agg(
        expr("map_from_entries(collect_list(struct(cid, share))) AS by_label")
    )
    tokens = _explode_query_tokens(queries).toDF("text_id", "n_terms", "feature")
    cid_type = dict(affinity.dtypes)["cid"]
    schema = f"term_query string, cid {cid_type}, score double, n_matched bigint"
    scores = aggregate_votes(tokens, leaf_shares, select_candidates, schema).withColumn(
        "score", F.round("score", 8)
    )
    ranked = top_per_group(scores, ["term_query"], [desc("score"), "cid"], k)
    return ranked.select("term_query", "rank", "cid", "score", "n_matched")


def coalesce_predictions(
    queries: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each query's ``cid`` from the first source that has one, with the ``source`` name.

    Each source has ``term_query, cid``. Unmatched queries get a null ``cid`` and ``source``.
    """
    candidates = queries.select("term_query")
    for priority, (name, source) in enumerate(sources.items()):
        prediction_expr = (
            f"struct({priority} AS place, cid, '{name}' AS source) AS answer"
        )
        predictions = source.selectExpr("term_query", prediction_expr)
        candidates = candidates.unionByName(predictions, allowMissingColumns=True)
    return (
        candidates.groupBy("term_query")
        .agg(
            F.min("answer").alias("first"), expr("bool_or(answer IS NULL) AS is_asked")
        )
        .filter("is_asked")
        .select("term_query", "first.cid", "first.source")
    )


def _join_term_stats(queries: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Left join each query's distinct tokens to ``term_stats`` and repartition by query."""
    joined = join_groups(_explode_query_tokens(queries), term_stats, ["term"], "left")
    return partition_by(joined, "term_query")


def _explode_query_tokens(queries: DataFrame) -> DataFrame:
    tokens = queries.withColumn(
        "tokens", expr("array_distinct(split(term_query, ' '))")
    )
    return tokens.selectExpr(
        "term_query", "size(tokens) AS n_terms", "explode(tokens) AS term"
    )


def zero_result_keywords(
    log: DataFrame, surface: SearchSurface = IMPRESSION_SURFACE
) -> DataFrame:
    """Return keywords with any zero-result search: ``key_word, show_pv, zero_pv, few_pv``."""
    list_name = expr("kv['e_name']")
    return (
        extract_surface_events(log, surface)
        .groupBy("key_word")
        .agg(
            count("*").alias("show_pv"),
            count_if(list_name.isin(*surface.zero_result_lists)).alias("zero_pv"),
            count_if(list_name.isin(*surface.few_result_lists)).alias("few_pv"),
        )
        .filter("zero_pv > 0")
    )


def count_title_matches(keywords: DataFrame, product: DataFrame) -> DataFrame:
    """Add ``n_products``: the count of active products whose title has every ``key_word`` token.

    Keywords with the same tokens are looked up once, among the titles that contain their rarest
    token. Tokens are shuffled as comma-separated strings, which are far smaller than arrays.
    """
    token_key = array_join(sort_array(text.distinct_tokens("key_word")), ",")
    queries = materialize(keywords.withColumn("wanted", token_key))
    titles = materialize(
        active_products(product).select(
            monotonically_increasing_id().alias("title_no"),
            "id",
            array_join(text.distinct_tokens("title"), ",").alias("held"),
        )
    )
    matches = (
        _candidate_titles(queries, titles)
        .filter("forall(tokens, token -> find_in_set(token, held) > 0)")
        .groupBy("wanted")
        .agg(count_distinct("id").alias("n_products"))
    )
    return join_groups(queries, matches, ["wanted"], "left").selectExpr(
        *keywords.columns, "coalesce(n_products, 0) AS n_products"
    )


def _candidate_titles(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each ``wanted`` key and its ``tokens`` with the titles containing its rarest token.

    Candidate pairs scale with keywords times titles, and few of them match. Postings therefore
    include the title's tokens, so pairs can be checked without another shuffle. Long titles are
    joined back afterwards instead, because copying them into each posting is quadratic in length.
    """
    postings = titles.withColumn("term", explode(split("held", ",")))
    frequencies = postings.groupBy("term").agg(count("*").alias("df"))
    vocabulary = materialize(
        frequencies.withColumn("term_no", monotonically_increasing_id())
    )
    lookups = materialize(_rarest_terms(queries, vocabulary))
    unused_terms = join_groups(vocabulary, lookups, ["term"], "left_anti")
    skipped_terms = broadcast(
        unused_terms.orderBy(desc("df"), "term").limit(SKIPPED_TERMS)
    )

    tokens = split("wanted", ",")
    is_long = octet_length("held") > CARRIED_BYTES
    short_postings = postings.filter(~is_long).join(skipped_terms, "term", "left_anti")
    short_candidates = join_groups(
        short_postings, lookups.withColumn("tokens", tokens), ["term"]
    )
    long_postings = postings.filter(is_long).select("title_no", "term")
    long_candidates = join_groups(long_postings, lookups, ["term"]).join(
        titles.filter(is_long), "title_no"
    )
    return short_candidates.unionByName(long_candidates.withColumn("tokens", tokens))


def _rarest_terms(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the rarest ``term`` per ``wanted`` key, dropping keys with an out-of-vocabulary term."""
    query_terms = queries.select("wanted", explode(split("wanted", ",")).alias("term"))
    # Use the numeric term ID to get a hash aggregate; a string would force a sort aggregate.
    rarest = (
        join_groups(query_terms, vocabulary, ["term"], "left")
        .groupBy("wanted")
        .agg(expr("min_by(term_no, coalesce(df, 0)) AS term_no"))
    )
    return rarest.join(vocabulary, "term_no").select("wanted", "term")
