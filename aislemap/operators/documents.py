"""Serialise, parse and validate the JSON prediction documents served to the search engine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json

from aislemap.functions.text import row_key
from aislemap.operators.catalog import LEVELS

# The fields of a list entry, in serialisation order.
ENTRY_TYPES = {
    "id": "string",
    "name": "string",
    "wt_clk": "double",
    "nm_wt_clk": "double",
    "cat_lv": "string",
    "is_peak": "string",
}

# Patterns for the first character of a JSON value of each type; 'n' matches null.
_JSON_PREFIX_PATTERNS = {"string": '^["n]', "double": "^[-0-9n]"}


def build_prediction_documents(tiers: DataFrame, key: str = "term_query") -> DataFrame:
    """Build one document per key: ``rowkey, cate_info``, with a list per level in rank order.

    A level without entries is ``[]``, so a row with a null ``level`` produces an empty document.
    """
    entries = tiers.selectExpr(
        key,
        "level",
        "rank",
        "struct(string(cate_id) AS id, cate_name AS name, wt_clk, nm_wt_clk, cat_lv, is_peak) AS e",
    )
    list_template = (
        "sort_array(collect_list(if(level = '{0}', struct(rank, e), NULL))).e AS {0}"
    )
    lists = entries.groupBy(key).agg(
        *[expr(list_template.format(level)) for level in LEVELS]
    )
    document = to_json(struct(*LEVELS), {"ignoreNullFields": "false"})
    return lists.select(row_key(key).alias("rowkey"), document.alias("cate_info"))


def with_leaf_grades(documents: DataFrame, day: int) -> DataFrame:
    """Add ``leaf_grades``, the leaf entries as ``id:grade,...``, to the documents of ``day``."""
    leaves = "from_json(cate_info, 'leaf_cate array<struct<id: string, cat_lv: string>>').leaf_cate"
    grades = f"array_join(transform({leaves}, e -> concat(e.id, ':', e.cat_lv)), ',')"
    return documents.withColumn(
        "leaf_grades", expr(f"if(pt = {day:d}, {grades}, NULL)")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed ``document`` of each ``cate_info``.

    A valid document is exactly one JSON object whose levels are absent, null or lists of objects
    with correctly typed fields. This is stricter than Spark's JSON parsers.
    """
    # Spark's parsers stop after the first value. To detect trailing content, wrap the text in an
    # array that must end with the text's own hash as a sentinel.
    sentinel = "xxhash64(cate_info)"
    values = f"try_cast(try_parse_json(concat('[', cate_info, ',', {sentinel}, ']')) AS array<variant>)"
    is_single_value = f"size(values) = 2 AND to_json(values[1]) = string({sentinel})"
    untyped = (
        f"try_cast(json AS {_document_type(dict.fromkeys(ENTRY_TYPES, 'variant'))})"
    )
    is_valid = " AND ".join(["untyped IS NOT NULL", *map(_is_valid_list, LEVELS)])
    return (
        # explode(array(...)) parses once; a plain projection would be inlined into every filter.
        documents.selectExpr("*", f"explode(array({values})) AS values")
        .selectExpr("*", f"if({is_single_value}, values[0], NULL) AS json")
        .selectExpr("*", f"explode(array({untyped})) AS untyped")
        .selectExpr(
            *documents.columns,
            f"try_cast(json AS {_document_type(ENTRY_TYPES)}) AS document",
            f"({is_valid}) IS TRUE AS is_valid",
        )
    )


def _is_valid_list(level: str) -> str:
    """Build a SQL type check on each field's JSON text, since casts coerce strings and numbers."""
    has_valid_types = " AND ".join(
        f"coalesce(to_json(e.{field}), 'null') RLIKE '{_JSON_PREFIX_PATTERNS[dtype]}'"
        for field, dtype in ENTRY_TYPES.items()
    )
    return f"""if(untyped.{level} IS NULL,
                  coalesce(to_json(variant_get(json, '$.{level}')), 'null') = 'null',
                  forall(untyped.{level}, e -> e IS NOT NULL AND {has_valid_types}))"""


def _document_type(field_types: dict[str, str]) -> str:
    entry_fields = ", ".join(
        f"{field}: {dtype}" for field, dtype in field_types.items()
    )
    level_fields = ", ".join(
        f"{level}: array<struct<{entry_fields}>>" for level in LEVELS
    )
    return f"struct<{level_fields}>"


def broken_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed validation: ``rowkey, cate_info, pt``."""
    return parsed.filter("NOT is_valid").select("rowkey", "cate_info", "pt")


def explode_document_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one typed row per list entry."""
    stack_args = ", ".join(f"'{level}', document.{level}" for level in LEVELS)
    return (
        parsed.filter("is_valid")
        .selectExpr(
            "rowkey", "pt", f"stack({len(LEVELS)}, {stack_args}) AS (level, entries)"
        )
        .selectExpr("rowkey", "pt", "level", "posexplode(entries) AS (place, e)")
        .selectExpr("rowkey", "pt", "level", "place + 1 AS rank", "e.*")
        .withColumnsRenamed({"id": "cate_id", "name": "cate_name"})
    )
