"""DataFrames shared across jobs for a single business day."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import WINDOW_DAYS, add_days, end_of_day_ms
from aislemap.functions.log_fields import DEFAULT_LOG_RULES, LogRules
from aislemap.operators import brands, catalog, click_graph, events, scoring
from aislemap.sources.inputs import (
    repartition_if_small,
    read_table,
    scan_snapshot,
    scan_trailing_window,
)
from aislemap.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Business day used when none is specified. Jobs never read the system clock.
DEFAULT_DAY = 20240722

# Input tables read by ``segmented_level_scores``.
SCORE_INPUTS = ("search_log", "item_snapshot", "query_segments", "category_snapshot")


@dataclass(frozen=True)
class BusinessDay:
    """Lazy DataFrames over the input tables in ``data_dir``; nothing is read until an action runs.

    ``given`` maps table names to DataFrames that override those inputs.
    """

    spark: SparkSession
    data_dir: str
    day: int = DEFAULT_DAY
    options: scoring.ScoringOptions = scoring.STANDARD_OPTIONS
    rules: LogRules = DEFAULT_LOG_RULES
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Return an input table with no date filter."""
        if name in self.given:
            return self.given[name]
        return read_table(self.spark, self.data_dir, name)

    def snapshot(self, name: str) -> DataFrame:
        """Return an input table's rows for the business day."""
        return scan_snapshot(self.table(name), self.day)

    def window(self, name: str, days: int = WINDOW_DAYS) -> DataFrame:
        """Return an input table's rows for the ``days`` days ending on the business day."""
        return scan_trailing_window(self.table(name), self.day, days)

    def lacking(self, *names: str) -> list[str]:
        """Log and return the named inputs that have no rows for the business day yet."""
        missing = [name for name in names if self.snapshot(name).isEmpty()]
        if missing:
            logger.warning("no rows for %s in %s", self.day, ", ".join(missing))
        return missing

    def output(self, out_dir: str | None, *inputs: str) -> Warehouse:
        """Return the output warehouse for a job that reads ``inputs``.

        If any input has no rows for the day, scratch storage is used instead of ``out_dir``. The
        job still returns its rows, but overwrites, marks and expires nothing in ``out_dir``, so a
        later run can process the day.
        """
        return Warehouse(
            self.spark, out_dir if out_dir and not self.lacking(*inputs) else None
        )

    @cached_property
    def next_day_log(self) -> DataFrame:
        """The next day's search log, used to evaluate predictions."""
        return scan_snapshot(self.table("search_log"), add_days(self.day, 1))

    @cached_property
    def item(self) -> DataFrame:
        """The day's item snapshot."""
        return self.snapshot("item_snapshot")

    @cached_property
    def product(self) -> DataFrame:
        """The day's product snapshot, repartitioned if small to parallelise title processing."""
        return repartition_if_small(self.snapshot("product_snapshot"))

    @cached_property
    def levels(self) -> DataFrame:
        """The day's flattened category tree."""
        return catalog.flatten_categories(self.snapshot("category_snapshot"))

    @cached_property
    def alias_counts(self) -> DataFrame:
        """Active product counts per brand alias and category."""
        return brands.brand_alias_counts(self.item, self.snapshot("brand_snapshot"))

    @cached_property
    def clicks(self) -> DataFrame:
        """The window's search clicks."""
        return events.search_clicks(
            self.window("search_log"),
            self.rules,
            numeric_versions=self.options.numeric_versions,
            null_safe_visitors=self.options.null_safe_visitors,
        )

    @cached_property
    def impressions(self) -> DataFrame:
        """The window's search result list impressions."""
        return events.search_impressions(self.window("search_log"), self.rules)

    @cached_property
    def click_edges(self) -> DataFrame:
        """The window's click counts per keyword and valid item."""
        return click_graph.click_edges(self.clicks, self.item)

    @cached_property
    def item_scores(self) -> DataFrame:
        """The window's click scores per keyword and item, as of the end of the day."""
        weights = scoring.last_click_weights(self.clicks)
        return scoring.query_item_scores(weights, end_of_day_ms(self.day))

    @cached_property
    def activity(self) -> DataFrame:
        """The window's combined clicks and impressions, for jobs that need both."""
        return events.search_activity(
            self.window("search_log"),
            self.rules,
            numeric_versions=self.options.numeric_versions,
            null_safe_visitors=self.options.null_safe_visitors,
        )

    @cached_property
    def viewed_terms(self) -> DataFrame:
        """Viewed keywords' terms from the built-in tokenizer, sharing the ``level_scores`` scan."""
        return scoring.viewed_terms(
            self._weights_and_viewed_days[1], self.options.weight_by_days
        )

    @cached_property
    def segmented_level_scores(self) -> DataFrame:
        """Level scores computed with the external segmenter's dictionary, ``query_segments``."""
        return self.level_scores(self.table("query_segments"))

    def category_scores(
        self, dictionary: DataFrame | None = None, item_scores: DataFrame | None = None
    ) -> DataFrame:
        """Score each keyword and category, using a date-partitioned dictionary or built-in terms.

        With a dictionary, pass the window's precomputed ``item_scores`` to avoid a log scan.
        """
        if dictionary is None:
            weights, _ = self._weights_and_viewed_days
            item_scores = scoring.query_item_scores(weights, end_of_day_ms(self.day))
            return scoring.query_category_scores(
                item_scores, self.item, self.viewed_terms
            )
        entries = scan_trailing_window(dictionary, self.day)
        terms = scoring.aggregate_keyword_terms(entries, self.options.weight_by_days)
        if item_scores is None:
            item_scores = self.item_scores
        return scoring.query_category_scores(item_scores, self.item, terms)

    def level_scores(self, dictionary: DataFrame | None = None) -> DataFrame:
        """Roll up ``category_scores`` to the three levels of the category tree."""
        return scoring.query_level_scores(self.category_scores(dictionary), self.levels)

    @cached_property
    def _weights_and_viewed_days(self) -> tuple[DataFrame, DataFrame]:
        return scoring.weights_and_viewed_days(self.activity)
