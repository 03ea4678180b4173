"""Corpora of queries, category names, titles and brand names, and their term dictionaries.

A corpus contains distinct ``raw_type, raw_info, raw_text, pt`` rows. A dictionary adds ``terms``
(the normalised text) and ``term_weights`` (its ``term:weight`` pairs).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from aislemap.functions import text
from aislemap.operators.groups import join_groups
from aislemap.session import task_count

Tokenizer = Callable[[Column], Column]

# Maps each corpus kind to its ``raw_type`` code.
RAW_TYPES = {"query": "1", "category": "2", "title": "3", "brand": "4"}

CORPUS_FIELDS = ("raw_type", "raw_info", "raw_text")
DICTIONARY_FIELDS = (*CORPUS_FIELDS, "terms", "term_weights")

# Target number of texts per block, a hash bucket of one day's texts processed by a single task.
BLOCK_TEXTS = 25_000


def filter_usable_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null, empty or the literal 'null' (case-insensitive)."""
    return df.filter(text.is_usable_text(column))


def with_term_query(keywords: DataFrame) -> DataFrame:
    """Add the tokenised ``key_word`` as ``term_query`` and drop keywords with no terms."""
    # Use explode because a filter would be pushed down to the scan and tokenise every log row.
    terms = when(text.is_usable_text("key_word"), text.terms("key_word")).otherwise("")
    return keywords.withColumn("term_query", explode(array_remove(array(terms), "")))


def query_corpus(impressions: DataFrame) -> DataFrame:
    """Build the corpus of distinct keywords in each day's impressions."""
    return _build_corpus(impressions, "query", lit("1"), "key_word")


def category_corpus(category: DataFrame) -> DataFrame:
    """Build the corpus of active category names, with ``<id>_<cate_type>`` as ``raw_info``."""
    raw_info = concat_ws("_", "id", "cate_type")
    return _build_corpus(category.filter("status = 1"), "category", raw_info, "name")


def title_corpus(product: DataFrame) -> DataFrame:
    """Build the corpus of active product titles, with ``<id>_<cid>`` as ``raw_info``."""
    return _build_corpus(
        product.filter("status = 1"), "title", concat_ws("_", "id", "cid"), "title"
    )


def brand_corpus(brand: DataFrame) -> DataFrame:
    """Build the corpus of full brand names, including aliases. ``raw_info`` is ``<id>_<type>``."""
    return _build_corpus(brand, "brand", concat_ws("_", "id", "type"), "name")


def _build_corpus(df: DataFrame, kind: str, raw_info: Column, column: str) -> DataFrame:
    texts = filter_usable_text(df, column).select(
        lit(RAW_TYPES[kind]), raw_info, column, "pt"
    )
    return texts.toDF(*CORPUS_FIELDS, "pt").distinct()


def segment_corpus(corpus: DataFrame, tokenizer: Tokenizer = text.tokens) -> DataFrame:
    """Tokenise ``raw_text`` into ``terms``.

    ``tokenizer`` must return an array of tokens that contain no spaces.
    """
    return corpus.withColumn("terms", array_join(tokenizer(col("raw_text")), " "))


def weight_terms(segmented: DataFrame) -> DataFrame:
    """Add ``term_weights``, the normalised TF-IDF weight of each distinct term.

    Terms are ordered by first occurrence and weights are rounded to 4 decimal places. Texts with
    no tokens are kept, with empty ``term_weights``.
    """
    pairs = "transform(entries, e -> concat(e.term, ':', CAST(e.score / total AS decimal(5, 4))))"
    return _with_tf_idf(segmented).selectExpr(
        *CORPUS_FIELDS, "terms", f"concat_ws(' ', {pairs}) AS term_weights", "pt"
    )


def term_dictionary(corpus: DataFrame, tokenizer: Tokenizer = text.tokens) -> DataFrame:
    """Tokenise a corpus and compute its term weights.

    Days are computed independently, so a backfill gives the same result as daily runs.
    """
    return weight_terms(segment_corpus(corpus, tokenizer))


def term_weight_rows(segmented: DataFrame) -> DataFrame:
    """Return ``position, tf, df`` and the unrounded ``weight`` per text and distinct term."""
    entries = _with_tf_idf(segmented).selectExpr(
        "*", "posexplode(entries) AS (place, e)"
    )
    return entries.selectExpr(
        "raw_info",
        "raw_text",
        "e.term",
        "place + 1 AS position",
        "e.tf",
        "e.df",
        "e.score / total AS weight",
    )


def _with_tf_idf(segmented: DataFrame) -> DataFrame:
    """Add each text's distinct terms as ``entries`` and the sum of their scores as ``total``.

    Scores are smoothed TF-IDF, computed per day and corpus. Each block of texts is shuffled once,
    together with the document frequencies of its terms. Texts are exploded into token occurrences
    only afterwards, which avoids shuffling one row per token.
    """
    day_keys = ["pt", "raw_type"]
    block_keys = ["pt", "raw_type", "block"]
    texts, n_blocks = _assign_blocks(segmented, day_keys)
    # Over-partition to limit skew, so a task rarely gets more than one full block.
    n_partitions = max(4 * n_blocks, task_count(segmented.sparkSession))
    tokens_expr = "array_remove(split(coalesce(text.terms, ''), ' '), '')"
    doc_frequencies = (
        texts.selectExpr(*block_keys, f"explode(array_distinct({tokens_expr})) AS term")
        .groupBy(*block_keys, "term")
        .count()
        .selectExpr(
            *block_keys,
            "term",
            "sum(count) OVER (PARTITION BY term, pt, raw_type) AS df",
        )
    )
    # Carry the text struct in one extra row with a null term to avoid copying it to every token.
    terms_expr = (
        f"if(text IS NULL, array(term), array_append({tokens_expr}, string(NULL)))"
    )
    occurrences = (
        texts.unionByName(doc_frequencies, allowMissingColumns=True)
        .repartition(n_partitions, *block_keys)
        .withColumn("text_id", monotonically_increasing_id())
        .selectExpr(
            *texts.columns,
            "text_id",
            "df",
            f"posexplode({terms_expr}) AS (place, term)",
        )
        .withColumn("text", expr("if(term IS NULL, text, NULL)"))
        .withColumn("df", expr("max(df) OVER (PARTITION BY term, pt, raw_type, block)"))
        .filter("n_texts IS NOT NULL")
        .withColumn("idf", expr("ln((n_texts + 1) / (df + 1)) + 1"))
    )
    entry_expr = "if(term IS NULL, NULL, struct(place, term, tf, df, score))"
    return (
        occurrences.groupBy("text_id", *block_keys, "text", "term", "df")
        .agg(
            expr("min(place) AS place"),
            expr("count(*) AS tf"),
            expr("sum(idf) AS score"),
        )
        .groupBy("text_id", *block_keys)
        .agg(
            expr("first(text, true) AS text"),
            expr(f"sort_array(collect_list({entry_expr})) AS entries"),
            F.sum("score").alias("total"),
        )
        .select("text.*", "entries", "total")
    )


def _assign_blocks(segmented: DataFrame, day: list[str]) -> tuple[DataFrame, int]:
    """Hash texts into blocks within each group defined by the ``day`` key columns.

    Return a DataFrame with each row packed into a ``text`` struct alongside its group size
    ``n_texts`` and its ``block``, and the number of full blocks the texts would fill.
    """
    counts = segmented.groupBy(*day).agg(count("*").alias("n_texts")).toArrow()
    group_sizes = broadcast(segmented.sparkSession.createDataFrame(counts))
    block_expr = (
        f"pmod(xxhash64(text.raw_info, text.raw_text), ceil(n_texts / {BLOCK_TEXTS}))"
    )
    texts = join_groups(
        segmented.select(*day, struct("*").alias("text")), group_sizes, day
    )
    n_blocks = sum(counts["n_texts"].to_pylist()) // BLOCK_TEXTS
    return texts.withColumn("block", expr(block_expr)), n_blocks


def filter_usable_query_entries(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary's query entries that have non-empty terms and weights."""
    queries = dictionary.filter(f"raw_type = '{RAW_TYPES['query']}'")
    return queries.filter("terms != '' AND term_weights != ''")


def diff_corpus(corpus: DataFrame, from_day: int, to_day: int) -> DataFrame:
    """Return the entries inserted or deleted between two days, labelled by ``action``."""
    changes = (
        corpus.filter(col("pt").isin(from_day, to_day))
        .groupBy("raw_info", "raw_text")
        .agg(F.min("pt").alias("first_pt"), F.max("pt").alias("last_pt"))
        .filter("first_pt = last_pt")
    )
    return segment_corpus(changes).selectExpr(
        "raw_info",
        "raw_text",
        "terms",
        f"if(last_pt = {to_day:d}, 'insert', 'delete') AS action",
    )
