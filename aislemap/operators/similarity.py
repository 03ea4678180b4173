"""Similarity joins between keywords, each represented as a sparse vector over items.

A self-join on item is quadratic in the number of keywords per item, so items are split by
popularity. Rare items are self-joined directly. Popular items only generate candidate pairs that
pass upper-bound pruning, following Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search" (2007). Each pair's overlap on popular items is then computed exactly.

To compute the bounds, popular items are grouped into tiers by ascending popularity. A keyword's
``tail`` at an item is the squared norm of its vector suffix: that item's tier and all later ones.
Two keywords can only overlap in the suffix starting at their first shared item. The most popular
items come last, where suffix norms are smallest.

Exact joins are still quadratic in the worst case, when all keywords share the same few items. For
sets there is also a MinHash LSH join, whose cost scales with the number of similar pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod, xxhash64

from aislemap.operators.groups import join_groups, top_per_group
from aislemap.sources.scratch import materialize

# Items with more keywords than this are treated as popular. Affects performance, not results.
RARE_ITEM_KEYWORDS = 128

# MinHashes per LSH band, and the false negative rate for a pair exactly at the threshold.
BAND_WIDTH = 3
MISS_RATE = 0.015

# Approximate maximum number of a keyword's vector entries packed into one row.
PACK_SIZE = 256

_PAIR_COLUMNS = ["word_a", "word_b", "size_a", "size_b"]

# Similarities are rounded to 6 decimals, so a value within this margin of the k-th best may tie.
_TIE_MARGIN = 2e-6


def nearest_keywords(
    edges: DataFrame, k: int = 10, rare_limit: int = RARE_ITEM_KEYWORDS
) -> DataFrame:
    """Find each keyword's ``k`` nearest neighbors by cosine similarity.

    Takes ``key_word, item, n_clicks`` and returns
    ``key_word, rank, related_word, similarity, n_shared``.
    """
    vectors = edges.selectExpr("key_word AS word", "item", "double(n_clicks) AS value")
    rare, popular = _split_by_popularity(vectors, rare_limit)
    pairs = _sum_overlaps(_join_on_shared_items(rare, rare).filter("word_a != word_b"))
    if not popular.isEmpty():
        normalized = materialize(_with_tails(popular)).selectExpr(
            "*",
            "value / sqrt(size) AS here",
            "sqrt(greatest(tail - value * value, 0) / size) AS rest",
        )
        packed_vectors = _pack_vectors(normalized)
        top_keywords = top_per_group(
            normalized, ["item"], [desc("here"), "word"], k + 1
        )
        seed_pairs = (
            _join_on_shared_items(normalized, top_keywords)
            .filter("word_a != word_b")
            .select(*_PAIR_COLUMNS)
        )
        scored_pairs = materialize(_add_overlap(pairs, seed_pairs, packed_vectors))
        candidates = _cosine_candidate_pairs(normalized, scored_pairs, k).distinct()
        candidates = candidates.join(scored_pairs, ["word_a", "word_b"], "left_anti")
        pairs = scored_pairs.unionByName(
            _sum_overlaps(_compute_pack_overlap(packed_vectors, candidates))
        )
    similarities = pairs.selectExpr(
        "word_a AS key_word",
        "word_b AS related_word",
        "round(dot / sqrt(size_a * size_b), 6) AS similarity",
        "n_shared",
    )
    neighbors = top_per_group(
        similarities, ["key_word"], [desc("similarity"), "related_word"], k
    )
    return neighbors.select(
        "key_word", "rank", "related_word", "similarity", "n_shared"
    )


def similar_sets(
    members: DataFrame, threshold: float = 0.5, rare_limit: int = RARE_ITEM_KEYWORDS
) -> DataFrame:
    """Find all keyword pairs whose item sets have a Jaccard similarity of at least ``threshold``.

    Takes distinct ``key_word, item`` and returns ``word_a, word_b, jaccard``, with
    ``word_a < word_b``.
    """
    vectors = members.selectExpr("key_word AS word", "item", "1D AS value")
    rare, popular = _split_by_popularity(vectors, rare_limit)
    relaxed_threshold = threshold - 1e-9
    pair_filter = f"word_a < word_b AND size_a / size_b BETWEEN {relaxed_threshold}D AND {1 / relaxed_threshold}D"
    pairs = _sum_overlaps(_join_on_shared_items(rare, rare).filter(pair_filter))
    if not popular.isEmpty():
        candidates = _jaccard_candidate_pairs(
            materialize(_with_tails(popular)), relaxed_threshold
        )
        pairs = _add_overlap(
            pairs, candidates.filter(pair_filter), _pack_vectors(popular)
        )
    return _filter_by_jaccard(pairs, threshold)


def _filter_by_jaccard(pairs: DataFrame, threshold: float) -> DataFrame:
    return pairs.selectExpr(
        "word_a", "word_b", "n_shared / (size_a + size_b - n_shared) AS jaccard"
    ).filter(col("jaccard") >= threshold)


def likely_similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Approximate ``similar_sets`` using MinHash LSH (Broder, 1997).

    Identical sets are deduplicated first. Sets that collide in any band become candidates, which
    are verified exactly. A pair of non-identical sets is missed with probability at most
    ``MISS_RATE``.
    """
    n_bands = math.ceil(
        math.log(MISS_RATE) / math.log1p(-min(threshold, 0.99) ** BAND_WIDTH)
    )
    entries = materialize(members.selectExpr("key_word AS word", "item", "1D AS value"))
    minhash_exprs = [
        f"min(xxhash64(item, {seed}))" for seed in range(n_bands * BAND_WIDTH)
    ]
    band_exprs = [
        f"xxhash64({', '.join(minhash_exprs[band::n_bands])})"
        for band in range(n_bands)
    ]
    sets = materialize(
        entries.groupBy("word").agg(
            count("*").alias("size"),
            expr(
                "struct(bit_xor(xxhash64(item, -1)), bit_xor(xxhash64(item, -2))) AS digest"
            ),
            expr(f"array({', '.join(band_exprs)}) AS bands"),
        )
    )
    canonical_words = sets.groupBy("digest").agg(F.min("word").alias("first"))
    labeled_sets = materialize(join_groups(sets, canonical_words, ["digest"]))
    distinct_sets = labeled_sets.filter("word = first")

    packed_vectors = _pack_vectors(
        join_groups(entries, distinct_sets.select("word"), ["word"], "left_semi")
    )
    canonical_pairs = _sum_overlaps(
        _compute_pack_overlap(
            packed_vectors, band_candidates(distinct_sets, threshold).distinct()
        )
    )
    canonical_pairs = _filter_by_jaccard(canonical_pairs, threshold).toDF(
        "first_a", "first_b", "jaccard"
    )
    pairs = canonical_pairs.union(distinct_sets.selectExpr("word", "word", "1D"))
    for side in "ab":
        pairs = join_groups(
            pairs,
            _add_side_suffix(labeled_sets.select("word", "first"), side),
            [f"first_{side}"],
        )
    return pairs.filter("first_a != first_b OR word_a < word_b").selectExpr(
        "least(word_a, word_b) AS word_a",
        "greatest(word_a, word_b) AS word_b",
        "jaccard",
    )


def band_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per LSH band collision between two sets of comparable ``size``."""
    bands = sets.select("word", "size", explode("bands").alias("band"))
    size_filter = f"least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}D"
    collisions = join_groups(
        _add_side_suffix(bands, "a", ("band",)),
        _add_side_suffix(bands, "b", ("band",)),
        ["band"],
    )
    return collisions.filter(f"word_a < word_b AND {size_filter}").select(
        *_PAIR_COLUMNS
    )


def _split_by_popularity(
    vectors: DataFrame, rare_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split entries into rare and popular items, adding each vector's squared norm as ``size``."""
    vectors = materialize(vectors)
    squared_norms = vectors.groupBy("word").agg(expr("sum(value * value) AS size"))
    popular_items = materialize(
        vectors.groupBy("item")
        .agg(count("*").alias("n_words"))
        .filter(f"n_words > {rare_limit}")
    )
    entries = join_groups(vectors, squared_norms, ["word"])
    return entries.join(popular_items, "item", "left_anti"), entries.join(
        popular_items, "item"
    )


def _add_side_suffix(
    df: DataFrame, side: str, shared: tuple[str, ...] = ("item",)
) -> DataFrame:
    return df.toDF(
        *[name if name in shared else f"{name}_{side}" for name in df.columns]
    )


def _join_on_shared_items(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per item and keyword pair. ``right`` must have few keywords per item."""
    return join_groups(
        _add_side_suffix(left, "a"), _add_side_suffix(right, "b"), ["item"]
    ).selectExpr(*_PAIR_COLUMNS, "value_a * value_b AS dot", "1L AS n_shared")


def _sum_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("dot").alias("dot"), F.sum("n_shared").alias("n_shared")
    )


def _with_tails(popular: DataFrame) -> DataFrame:
    """Add the squared suffix norm ``tail``, and ``tail_hash``, which matches for equal suffixes.

    The window runs over per-tier aggregates, so each partition has at most a few thousand rows.
    """
    tiered_entries = popular.withColumn(
        "tier", expr("floor(4 * log2(n_words)) * 16 + (hash(item) & 15)")
    )
    suffix_window = "OVER (PARTITION BY word ORDER BY tier DESC)"
    tails = (
        tiered_entries.groupBy("word", "tier")
        .agg(
            expr("sum(value * value) AS mass"),
            expr("bit_xor(xxhash64(item, value)) AS mark"),
        )
        .selectExpr(
            "word",
            "tier",
            f"sum(mass) {suffix_window} AS tail",
            f"bit_xor(mark) {suffix_window} AS tail_hash",
        )
    )
    return join_groups(tiered_entries, tails, ["word", "tier"]).drop("tier", "n_words")


def _jaccard_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return pairs whose suffixes at a shared popular item can both reach the required overlap."""
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = _add_side_suffix(
        entries.filter(f"tail >= {2 * min_overlap_ratio} * size"), "s"
    )
    larger = _add_side_suffix(entries.filter(f"tail >= {threshold} * size"), "l")
    ordered_pair_expr = """if(word_s < word_l, named_struct('word_a', word_s, 'word_b', word_l,
                                                   'size_a', size_s, 'size_b', size_l),
                                      named_struct('word_a', word_l, 'word_b', word_s,
                                                   'size_a', size_l, 'size_b', size_s)) AS pair"""
    return (
        join_groups(larger, smaller, ["item"])
        .filter(
            f"size_s <= size_l AND least(tail_s, tail_l) >= {min_overlap_ratio} * (size_s + size_l)"
        )
        .selectExpr(ordered_pair_expr)
        .select("pair.*")
    )


def _cosine_candidate_pairs(
    unit: DataFrame, scored_pairs: DataFrame, k: int
) -> DataFrame:
    """Return pairs that could rank in a keyword's top ``k`` based on popular items alone.

    ``scored_pairs`` covers neighbors that share a rare item or have the highest normalized weights
    on a popular one. It gives each keyword a lower bound, ``bar``, on its k-th best similarity.
    Each item's keywords are bucketed into bands, and only bands whose upper bound reaches ``bar``
    are probed. Keywords with equal norms and suffixes score the same here, with ties broken by
    name, so only the first ``k + 1`` of them need to be indexed.
    """
    lower_bound_expr = f"dot / sqrt(size_a * size_b) - {_TIE_MARGIN} AS bar"
    lower_bounds = top_per_group(
        scored_pairs.selectExpr("word_a AS word", lower_bound_expr),
        ["word"],
        [desc("bar")],
        k,
    )
    lower_bounds = lower_bounds.filter(f"rank = {k}").drop("rank")
    query_entries = _add_side_suffix(
        join_groups(unit, lower_bounds, ["word"], "left").fillna({"bar": 0.0}), "a"
    )

    # Bands are evenly spaced on a logit scale, so they are narrowest for the highest item weights.
    band_expr = "struct(floor(8 * ln(here / (1.000001 - here))), ceil(8 * rest))"
    inverted_index = top_per_group(unit, ["item", "size", "tail_hash"], ["word"], k + 1)
    inverted_index = _add_side_suffix(
        inverted_index.withColumn("band", expr(band_expr)), "b", shared=("item", "band")
    )
    band_bounds = inverted_index.groupBy("item", "band").agg(
        F.max("here_b").alias("here_b"), F.max("rest_b").alias("rest_b")
    )
    bound_filter = "here_a * here_b + rest_a * rest_b >= bar_a"
    probes = (
        join_groups(query_entries, band_bounds, ["item"])
        .filter(bound_filter)
        .drop("here_b", "rest_b")
    )
    candidates = join_groups(probes, inverted_index, ["item", "band"])
    return candidates.filter(f"word_a != word_b AND {bound_filter}").select(
        *_PAIR_COLUMNS
    )


def _pack_vectors(entries: DataFrame) -> DataFrame:
    """Collect each keyword's entries into maps, hash-bucketed by ``pack`` if any has too many."""
    max_entries = entries.groupBy("word").count().agg(F.max("count")).first()[0] or 1
    pack_id = pmod(xxhash64("item"), lit(math.ceil(max_entries / PACK_SIZE))).alias(
        "pack"
    )
    value_map = expr("map_from_entries(collect_list(struct(item, value))) AS values")
    return materialize(entries.groupBy("word", pack_id).agg(value_map))


def _add_overlap(
    pairs: DataFrame, candidates: DataFrame, packed_vectors: DataFrame
) -> DataFrame:
    """Merge ``pairs`` with ``candidates`` and add each pair's overlap in ``packed_vectors``."""
    all_pairs = materialize(
        _sum_overlaps(pairs.unionByName(candidates, allowMissingColumns=True))
    )
    return _sum_overlaps(
        all_pairs.unionByName(_compute_pack_overlap(packed_vectors, all_pairs))
    )


def _compute_pack_overlap(packed_vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute per-item products by looking up each pair's smaller vector in the larger, by pack."""
    ordered_pairs = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "if(size_a <= size_b, word_a, word_b) AS word_short",
        "if(size_a <= size_b, word_b, word_a) AS word_long",
    )
    probes = join_groups(
        ordered_pairs,
        _add_side_suffix(packed_vectors, "short", ("pack",)),
        ["word_short"],
    )
    return (
        join_groups(
            probes,
            _add_side_suffix(packed_vectors, "long", ("pack",)),
            ["word_long", "pack"],
        )
        .selectExpr(
            *_PAIR_COLUMNS, "values_long", "explode(values_short) AS (item, value)"
        )
        .selectExpr(
            *_PAIR_COLUMNS, "value * values_long[item] AS dot", "1L AS n_shared"
        )
        .filter("dot IS NOT NULL")
    )
