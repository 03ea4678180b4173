"""Publish predictions to the serving tables and read back published documents."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import trailing_days
from aislemap.functions.log_fields import LogRules, SearchSurface
from aislemap.operators import documents, events, grading, ranking, serving
from aislemap.plans import catalog, predictions
from aislemap.plans.business_day import DEFAULT_DAY, SCORE_INPUTS, BusinessDay
from aislemap.sources.inputs import repartition_if_small, read_table
from aislemap.sources.scratch import materialize
from aislemap.sources.tables import KeyedTable
from aislemap.sources.warehouse import Warehouse

# Retention period for the archive of published documents.
ARCHIVE_RETENTION_DAYS = 30

# Log rules for a storefront that also has a web app and search boxes on shop and campaign pages.
_STOREFRONT_PAGES = ("搜索结果页", "shop", "campaign")
STOREFRONT_RULES = LogRules(
    keyword_keys=("KEYWORD", "keyWord", "key_word", "keyword"),
    visitor_columns=("device_id",),
    minimum_versions=(("android", "4.2"), ("ios", "4.1"), ("h5", "3.9")),
    clicks=SearchSurface(
        "event_click", _STOREFRONT_PAGES, (), ("搜索结果页_商品list_点击",)
    ),
    impressions=SearchSurface(
        "list_show", _STOREFRONT_PAGES, (), ("搜索结果页_商品list_曝光",)
    ),
)

_SERVED_KEY_TRACE_SQL = """
    WITH archived AS (SELECT rowkey, count(*) AS n FROM {0}.prediction_archive GROUP BY rowkey),
    chains AS (SELECT leaf_cate_id, count(*) AS n FROM {0}.category_levels GROUP BY leaf_cate_id),
    profiled AS (
        SELECT rowkey, term_query, cate_ids, chains.n
        FROM {0}.query_profiles_by_rowkey
        LEFT JOIN {0}.top_leaf_categories USING (term_query)
        LEFT JOIN chains ON leaf_cate_id <=> bigint(substring_index(cate_ids, ',', 1))
    )
    SELECT rowkey, pt, coalesce(archived.n, 0) AS n_archived, term_query, cate_ids,
           coalesce(profiled.n, 0) AS n_chains
    FROM {0}.serving LEFT JOIN archived USING (rowkey) LEFT JOIN profiled USING (rowkey)
"""


def serving_table(out: Warehouse) -> KeyedTable:
    """Return the table of the latest document per ``rowkey``; republishing an old day is safe."""
    return out.keyed("serving", ["rowkey"], prefer=["pt DESC"])


def publish_predictions(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the day's predictions as JSON documents and upsert them into the serving table.

    A new serving table is seeded with the latest document per key from ``serving_history``.
    """
    facts = BusinessDay(spark, data_dir, day)
    out = facts.output(out_dir, *SCORE_INPUTS)
    if not serving_table(out).exists():
        history = facts.table("serving_history").filter(f"pt < {day:d}")
        serving_table(out).merge(serving.get_latest_versions(history).drop("version"))
    return documents.with_leaf_grades(
        publish(out, facts.segmented_level_scores, day), day
    )


def publish(
    out: Warehouse, level_scores: DataFrame, day: int, grader: str = "entropy"
) -> DataFrame:
    """Grade, archive and upsert one day's scores. Unscored keys keep their existing documents."""
    prediction_docs = documents.build_prediction_documents(
        grading.GRADERS[grader](level_scores)
    )
    archive = out.dated("prediction_archive")
    archive.replace_days(prediction_docs.selectExpr("*", f"{day:d}L AS pt"), [day])
    archive.expire(day, ARCHIVE_RETENTION_DAYS)
    return serving_table(out).merge(archive.read([day])).read()


def configured_publishing(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
    rules: LogRules = STOREFRONT_RULES,
    grader: str = "threshold",
) -> DataFrame:
    """Publish predictions using the given log rules and grader, and return the served entries."""
    facts = BusinessDay(spark, data_dir, day, rules=rules)
    out = facts.output(out_dir, "search_log", "item_snapshot", "category_snapshot")
    served_docs = repartition_if_small(publish(out, facts.level_scores(), day, grader))
    return documents.explode_document_entries(
        documents.parse_documents(served_docs)
    ).drop("pt")


def named_output_tables(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
    database: str | None = None,
    catch_up_days: int = 2,
) -> DataFrame:
    """Publish recent days to Spark SQL catalog tables and trace each served key across them.

    Tables are registered in ``database``, which defaults to a name derived from the output path.
    If the serving table already exists, days with missing input partitions are skipped.
    """
    root = Warehouse(spark, out_dir).root
    out = Warehouse(
        spark, root.path, database or f"aislemap_{crc32(root.path.encode()):08x}"
    )
    has_tables = serving_table(out).exists()
    for business_day in trailing_days(day, catch_up_days):
        facts = BusinessDay(spark, data_dir, business_day)
        if not (has_tables and facts.lacking(*SCORE_INPUTS)):
            scores = materialize(facts.segmented_level_scores)
            catalog.store_levels(out, facts)
            predictions.store_query_profiles(out, scores)
            predictions.store_top_leaves(out, scores)
            publish(out, scores, business_day)
    return spark.sql(_SERVED_KEY_TRACE_SQL.format(out.database))


def demo_query_sample(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a systematic sample of the scored queries as one row, for manual review."""
    facts = BusinessDay(spark, data_dir, day)
    return publish_sample(
        facts.output(out_dir, *SCORE_INPUTS), facts.segmented_level_scores
    )


def sample_table(out: Warehouse) -> KeyedTable:
    """Return the key-value table that holds the query sample."""
    return out.keyed("query_sample", ["rowkey"])


def publish_sample(out: Warehouse, level_scores: DataFrame) -> DataFrame:
    """Sample the scored queries and upsert them into the sample table as a single row."""
    sample = ranking.systematic_sample(ranking.query_head_score(level_scores))
    return sample_table(out).merge(ranking.pack_sample_row(sample)).read()


def serving_snapshot(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Reconstruct the key-value store's contents as of ``day`` from the archive."""
    return serving.serving_snapshot(read_table(spark, data_dir, "serving_history"), day)


def served_document_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the archived documents into typed rows and quarantine malformed documents."""
    parsed = _read_parsed_history(spark, data_dir)
    Warehouse(spark, out_dir).table("broken_documents").replace(
        documents.broken_documents(parsed)
    )
    return documents.explode_document_entries(parsed)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each query's published leaf categories change between consecutive versions."""
    return serving.prediction_drift(
        documents.explode_document_entries(_read_parsed_history(spark, data_dir))
    )


def stale_served_categories(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """List served leaf categories that are stale relative to the day's product catalog."""
    facts = BusinessDay(spark, data_dir, day)
    served_docs = serving.serving_snapshot(
        facts.table("serving_history"), day, versions=1
    )
    entries = documents.explode_document_entries(documents.parse_documents(served_docs))
    return serving.find_stale_entries(
        entries, facts.snapshot("category_snapshot"), facts.item
    )


def _read_parsed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(
        repartition_if_small(read_table(spark, data_dir, "serving_history"))
    )


def serving_coverage(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute the share of searches with an unexpired prediction for each archived day."""
    facts = BusinessDay(spark, data_dir, day)
    return serving.serving_coverage(
        events.search_impressions(facts.window("search_log", ARCHIVE_RETENTION_DAYS)),
        facts.table("query_segments").filter(f"pt <= {day:d}"),
        facts.window(
            "serving_history", ARCHIVE_RETENTION_DAYS + serving.STORE_TTL_DAYS
        ),
    )
