"""Build and maintain the date-partitioned term dictionaries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from aislemap.functions.days import (
    WINDOW_DAYS,
    add_days,
    is_in_partitions,
    trailing_days,
)
from aislemap.learning import segmentation
from aislemap.operators import audits, brands, events, terms
from aislemap.parallel import for_each
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.inputs import list_available_days, scan_days, scan_snapshot
from aislemap.sources.scratch import materialize
from aislemap.sources.tables import DatedTable, KeyedTable
from aislemap.sources.tsv import parse_tsv
from aislemap.sources.warehouse import Warehouse

# Maps each corpus to its source table.
CORPORA = {
    "query": "search_log",
    "category": "category_snapshot",
    "title": "product_snapshot",
    "brand": "brand_snapshot",
}


def corpus_texts(facts: BusinessDay, corpus: str) -> DataFrame:
    """Extract a corpus's texts from all partitions of its source table."""
    extractors: dict[str, Callable[[DataFrame], DataFrame]] = {
        "query": lambda log: terms.query_corpus(
            events.search_impressions(log, facts.rules)
        ),
        "category": terms.category_corpus,
        "title": terms.title_corpus,
        "brand": terms.brand_corpus,
    }
    return extractors[corpus](facts.table(CORPORA[corpus]))


def dictionary_table(
    out: Warehouse, corpus: str, lexicon: DataFrame | None = None
) -> DatedTable:
    """Return a corpus's built-in token dictionary, or its word dictionary if given a lexicon."""
    return out.dated(f"{corpus}_{'term' if lexicon is None else 'word'}_dictionary")


def query_term_dictionary(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the dictionary of viewed keywords over the trailing window."""
    return fill_window(
        BusinessDay(spark, data_dir, day), Warehouse(spark, out_dir), "query"
    )


def title_term_dictionary(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the dictionary of product titles over the trailing window."""
    return fill_window(
        BusinessDay(spark, data_dir, day), Warehouse(spark, out_dir), "title"
    )


def category_term_dictionary(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the day's dictionary of category names."""
    return rebuild_day(
        BusinessDay(spark, data_dir, day), Warehouse(spark, out_dir), "category"
    )


def brand_term_dictionary(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the day's dictionary of brand names."""
    return rebuild_day(
        BusinessDay(spark, data_dir, day), Warehouse(spark, out_dir), "brand"
    )


def fill_window(
    facts: BusinessDay, out: Warehouse, corpus: str, lexicon: DataFrame | None = None
) -> DataFrame:
    """Backfill the window's pending partitions. Days with no input are left for a later run."""
    table = dictionary_table(out, corpus, lexicon)
    window = trailing_days(facts.day)
    pending = scan_days(
        facts.table(CORPORA[corpus]), set(window) - set(table.done_days())
    )
    build_days = partial(
        _build_dictionary_days, corpus_texts(facts, corpus), lexicon=lexicon
    )
    if not table.exists():
        # Days that produce entries must exist in the input, so only check the remaining days.
        table.replace_days(build_days(window), clustered=True)
        pending = scan_days(pending, set(window) - set(table.done_days()))
    table.backfill(list_available_days(pending), build_days, clustered=True)
    table.expire(facts.day, WINDOW_DAYS)
    return table.read(window)


def _build_dictionary_days(
    corpus: DataFrame, days: list[int], lexicon: DataFrame | None = None
) -> DataFrame:
    """Segment and weight texts, materializing the segments as weighting reads them three times."""
    return terms.weight_terms(
        materialize(_segment_texts(scan_days(corpus, days), lexicon))
    )


def _segment_texts(corpus: DataFrame, lexicon: DataFrame | None) -> DataFrame:
    tokens = terms.segment_corpus(corpus)
    return tokens if lexicon is None else segmentation.segment_terms(tokens, lexicon)


def rebuild_day(
    facts: BusinessDay, out: Warehouse, corpus: str, lexicon: DataFrame | None = None
) -> DataFrame:
    """Overwrite the day's partition. Nothing is written or marked done if its input is missing."""
    segmented = _segment_texts(
        scan_snapshot(corpus_texts(facts, corpus), facts.day), lexicon
    )
    table = dictionary_table(out, corpus, lexicon)
    return _store_day(facts, table, corpus, terms.weight_terms(segmented))


def _store_day(
    facts: BusinessDay, table: DatedTable, corpus: str, entries: DataFrame
) -> DataFrame:
    if facts.lacking(CORPORA[corpus]):
        return entries
    table.replace_days(entries, [facts.day]).expire(facts.day, WINDOW_DAYS)
    return table.read([facts.day])


def word_term_dictionaries(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the day's four word-level dictionaries without running the external segmenter.

    The lexicon is trained on brand names and that segmenter's historical query output. Boundary
    agreement is reported against the segmenter's title output, which is held out from training.
    """
    facts = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    as_of_filter = f"pt <= {day:d}"
    segments = terms.filter_usable_query_entries(
        facts.table("query_segments").filter(as_of_filter)
    )
    aliases = brands.brand_aliases(facts.table("brand_snapshot").filter(as_of_filter))
    examples = segmentation.deduplicate_labels(
        segmentation.labelled_texts(segments)
    ).unionByName(
        segmentation.examples_from_names(aliases.selectExpr("brand_name AS raw_text"))
    )
    lexicon = (
        out.table("dictionary_lexicon").replace(segmentation.train(examples)).read()
    )

    texts = reduce(
        DataFrame.unionByName, [corpus_texts(facts, corpus) for corpus in CORPORA]
    )
    entries = materialize(
        terms.weight_terms(_segment_texts(scan_snapshot(texts, day), lexicon))
    )

    def store_dictionary(corpus: str) -> DataFrame:
        corpus_entries = entries.filter(col("raw_type") == terms.RAW_TYPES[corpus])
        return _store_day(
            facts, dictionary_table(out, corpus, lexicon), corpus, corpus_entries
        )

    stored = for_each(spark, CORPORA, store_dictionary)
    title_lines = facts.table("segmenter_lines").filter("corpus = 'title'")
    labelled = segmentation.labelled_texts(
        parse_tsv(title_lines, terms.DICTIONARY_FIELDS)[0]
    )
    out.report(
        "title_word_agreement",
        segmentation.boundary_agreement(stored["title"], labelled),
    )
    return reduce(DataFrame.unionByName, stored.values())


def title_term_weights(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute smoothed TF-IDF weights for the day's title terms, as rows for a search index."""
    corpus = terms.title_corpus(
        BusinessDay(spark, data_dir, day).snapshot("product_snapshot")
    )
    return terms.term_weight_rows(terms.segment_corpus(corpus))


def title_dictionary_merge(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge title changes since the previous day into ``current_titles`` and return them.

    Only changed titles are segmented and written. The day is used as the batch ID, so the merge is
    idempotent. After missed runs, all changes since the last merge are applied. If the day's
    snapshot is missing, every entry is returned as a delete but the table is left unchanged.
    """
    facts = BusinessDay(spark, data_dir, day)
    return merge_titles(facts.output(out_dir, "product_snapshot"), facts)


def current_titles(out: Warehouse) -> KeyedTable:
    """Return the table of title dictionary entries as of the last merge."""
    return out.keyed("current_titles", ["raw_info", "raw_text"])


def merge_titles(out: Warehouse, facts: BusinessDay) -> DataFrame:
    """Update ``current_titles`` to the business day's snapshot and return the changes."""
    day = facts.day
    yesterday = add_days(facts.day, -1)
    corpus = corpus_texts(facts, "title").select("raw_info", "raw_text", "pt")
    target = current_titles(out)
    if not target.exists():
        entries = scan_snapshot(corpus, yesterday).drop("pt")
        target.upsert(terms.segment_corpus(entries), batch_id=yesterday)
    elif target.last_batch() < day:
        # The last merged snapshot may have expired, so diff against the target table instead.
        existing = target.read().selectExpr(
            "raw_info", "raw_text", f"{yesterday:d}L AS pt"
        )
        corpus = scan_snapshot(corpus, day).unionByName(existing)
    changes = materialize(terms.diff_corpus(corpus, yesterday, day))
    target.upsert(
        changes.filter("action = 'insert'").drop("action"),
        delete=changes.filter("action = 'delete'").drop("action"),
        batch_id=day,
    )
    return changes


def dictionary_backfill(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill missing ``query_segments`` partitions and report missing keyword counts per day."""
    facts = BusinessDay(spark, data_dir, day)
    window = trailing_days(day)
    table = Warehouse(spark, out_dir).dated_copy(
        "query_segments", facts.table("query_segments")
    )
    existing = table.done_days()
    corpus = materialize(terms.query_corpus(facts.impressions))
    backfilled = table.backfill(
        list_available_days(corpus), partial(_build_dictionary_days, corpus)
    )
    action = when(is_in_partitions(existing), "kept").when(
        is_in_partitions(backfilled), "built"
    )
    return (
        audits.build_date_spine(spark, day)
        .join(audits.dictionary_gaps(table.read(window), corpus), "pt", "left")
        .select("pt", action.otherwise("empty").alias("action"), "n_rows", "n_missing")
        .fillna(0)
    )
