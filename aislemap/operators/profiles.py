"""Profiles: one row per query or brand, with a packed ``id:name:score,...`` list per level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, ltrim, substring_index

from aislemap.functions.text import row_key
from aislemap.operators.catalog import LEVELS
from aislemap.operators.grading import SCORE_DECIMALS

LIST_COLUMNS = {level: f"{level}_score" for level in LEVELS}

# Three colon-separated fields; the last is a decimal number, optionally padded with ASCII whitespace.
_WELL_FORMED_ENTRY = (
    r"\A[^:]*+:[^:]*+:\s*+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\s*+\z"
)
_ASCII_WHITE_SPACE = " \t\n\r\f\v"


def pack_scores(scores: DataFrame, key: str, score: Column) -> DataFrame:
    """Serialize each key's distinct entries into one list per level, sorted by descending score.

    Levels with no entries are null. ``score`` must be an integer or decimal type to avoid
    scientific notation. A null name is omitted along with its delimiter. List size is bounded by
    the category tree, regardless of traffic volume.
    """
    entry_expr = "struct(-score, cate_id, cate_name, concat_ws(':', cate_id, cate_name, score) AS text)"
    entries = scores.withColumn("score", score).selectExpr(
        key, "level", f"{entry_expr} AS entry"
    )
    entries_by_level = entries.groupBy(key).agg(
        *[
            expr(f"collect_set(if(level = '{level}', entry, NULL)) AS {level}")
            for level in LEVELS
        ]
    )
    packed_exprs = [
        f"nullif(array_join(sort_array({level}).text, ','), '') AS {column}"
        for level, column in LIST_COLUMNS.items()
    ]
    return entries_by_level.selectExpr(key, *packed_exprs)


def add_rowkey(profiles: DataFrame, key: str) -> DataFrame:
    """Add ``rowkey``, the Base64-encoded key used for lookups in the key-value store."""
    return profiles.select(key, row_key(key).alias("rowkey"), *LIST_COLUMNS.values())


def build_query_profiles(level_scores: DataFrame) -> DataFrame:
    """Pack each query's click scores into a profile, with 4 decimal places."""
    score = col("click_score").cast(f"decimal(38, {SCORE_DECIMALS})")
    return pack_scores(
        level_scores.filter("click_score IS NOT NULL"), "term_query", score
    )


def build_brand_profiles(level_counts: DataFrame) -> DataFrame:
    """Pack each brand alias's product counts into a profile."""
    return pack_scores(level_counts, "brand_name", col("prod_num"))


def unpack_profiles(profiles: DataFrame, key: str = "term_query") -> DataFrame:
    """Explode packed lists into rows of the key and ``level, position, cate_id, cate_name, score``.

    A valid entry has three fields, the last a finite number. Malformed entries are dropped without
    raising an error and leave gaps in ``position``.
    """
    stack_args = ", ".join(
        f"'{level}', {column}" for level, column in LIST_COLUMNS.items()
    )
    return (
        profiles.selectExpr(
            key, f"stack({len(LEVELS)}, {stack_args}) AS (level, packed)"
        )
        .selectExpr(key, "level", "posexplode(split(packed, ',')) AS (place, entry)")
        .filter(col("entry").rlike(_WELL_FORMED_ENTRY))
        .select(
            key,
            "level",
            expr("place + 1 AS position"),
            ltrim(substring_index("entry", ":", 1), lit(_ASCII_WHITE_SPACE)).alias(
                "cate_id"
            ),
            expr(
                "substring_index(substring_index(entry, ':', 2), ':', -1) AS cate_name"
            ),
            expr("try_cast(substring_index(entry, ':', -1) AS double) AS score"),
        )
        .filter("abs(score) < double('Infinity')")
    )
