"""Column expressions for the keyword, visitor, screen and version fields of the search log.

Nearly every job uses these expressions, so they are cached.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    split,
    to_json,
    trim,
    when,
)

# Attribute keys that different app releases use for the search query, in order of precedence.
KEYWORD_KEYS = ("keyword", "key_word", "keyWord")

# The composite key that identifies a visitor.
VISITOR_COLUMNS = ("imei", "imsi", "device_id", "userid")

# The earliest app version on each platform that logs reliable item events.
MINIMUM_VERSIONS = (("android", "4.1"), ("ios", "4.0"))


@dataclass(frozen=True)
class SearchSurface:
    """An event type and the screens and lists on which it counts as a search event."""

    event_type: str
    pages: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    result_lists: tuple[str, ...] = ()
    zero_result_lists: tuple[str, ...] = ()
    few_result_lists: tuple[str, ...] = ()

    @cached_property
    def is_event(self) -> Column:
        """Whether a log row has this event type."""
        return col("event_type") == self.event_type

    @cached_property
    def matches(self) -> Column:
        """Whether a log row's ``page``, ``name`` or ``e_name`` attribute matches this surface."""
        list_names = self.result_lists + self.zero_result_lists + self.few_result_lists
        return (
            expr("kv['page']").isin(*self.pages)
            | expr("kv['name']").isin(*self.names)
            | expr("kv['e_name']").isin(*list_names)
        )


# The app's names for the result page and its lists: regular and category results, followed by
# the recommendations shown when a search returns no results or few results.
CLICK_SURFACE = SearchSurface(
    event_type="event_click",
    pages=("搜索结果页",),
    names=("搜索结果页_商品list_点击",),
    result_lists=("搜索结果页_商品list_点击", "分类搜索结果页_商品list_点击"),
    zero_result_lists=(
        "搜索结果页_零结果_推荐商品list_点击",
        "搜索无结果页_推荐商品list_点击",
    ),
    few_result_lists=("搜索结果页_少结果_推荐商品list_点击",),
)
IMPRESSION_SURFACE = SearchSurface(
    event_type="list_show",
    pages=("搜索结果页",),
    names=("搜索结果页_商品list_曝光",),
    result_lists=("搜索结果页_商品list_曝光", "分类搜索结果页_商品list_曝光"),
    zero_result_lists=(
        "搜索结果页_零结果_推荐商品list_曝光",
        "搜索无结果页_推荐商品list_曝光",
    ),
    few_result_lists=("搜索结果页_少结果_推荐商品list_曝光",),
)


@dataclass(frozen=True)
class LogRules:
    """Parsing rules for a shop's search log. The defaults match the standard app."""

    keyword_keys: tuple[str, ...] = KEYWORD_KEYS
    visitor_columns: tuple[str, ...] = VISITOR_COLUMNS
    minimum_versions: tuple[tuple[str, str], ...] = MINIMUM_VERSIONS
    clicks: SearchSurface = CLICK_SURFACE
    impressions: SearchSurface = IMPRESSION_SURFACE

    @classmethod
    def from_settings(cls, settings: Mapping) -> LogRules:
        """Build rules from parsed JSON, where the versions and both surfaces are objects."""

        def convert(name: str, value):
            if name in ("clicks", "impressions"):
                return SearchSurface(
                    **{key: convert(key, inner) for key, inner in value.items()}
                )
            if isinstance(value, Mapping):
                return tuple(value.items())
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: convert(name, value) for name, value in settings.items()})


DEFAULT_LOG_RULES = LogRules()


@cache
def keyword(keys: tuple[str, ...] = KEYWORD_KEYS) -> Column:
    """Extract the trimmed search query from the first key with a non-null value, even if blank."""
    return trim(coalesce(*[col("kv")[key] for key in keys]))


@cache
def visitor_id(
    null_safe: bool = False, columns: tuple[str, ...] = VISITOR_COLUMNS
) -> Column:
    """Concatenate ``columns`` into a visitor ID, which is null if any column is null.

    With ``null_safe``, nulls become empty strings and the values are encoded as a JSON array, so
    that visitors with a missing device field do not all collapse into one ID.
    """
    if null_safe:
        return to_json(array(*[coalesce(name, lit("")) for name in columns]))
    return concat(*columns)


@cache
def passes_version_gate(
    numeric: bool = False, minimums: tuple[tuple[str, str], ...] = MINIMUM_VERSIONS
) -> Column:
    """Check whether ``version`` meets the minimum for its ``os``. The result is never null.

    Versions compare lexicographically, so '10.0' is below '4.1', unless ``numeric`` is set.
    """
    meets_minimum = (
        _meets_min_version_numeric if numeric else _meets_min_version_lexical
    )
    conditions = [
        (col("os") == os) & meets_minimum(minimum) for os, minimum in minimums
    ]
    return reduce(or_, conditions).eqNullSafe(True)


def _meets_min_version_lexical(minimum: str) -> Column:
    return col("version") >= minimum


def _meets_min_version_numeric(minimum: str) -> Column:
    min_parts = [int(part) for part in minimum.split(".")]
    is_malformed = col("version").rlike(r"[^0-9.]|[0-9]{10}|(\A|\.)(\.|\z)")
    parts = split(concat("version", lit(".0" * len(min_parts))), r"\.").cast(
        "array<int>"
    )
    return when(~is_malformed, parts >= lit(min_parts))
