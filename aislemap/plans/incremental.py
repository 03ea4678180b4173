"""Update item scores incrementally, one daily log partition at a time.

Last-click attribution is computed within each day, so a day's click weights are immutable once
written and serve as the incremental state. Logistic decay cannot be updated by a constant factor,
so each weight keeps its timestamp and the decay is recomputed at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import WINDOW_DAYS, add_days, end_of_day_ms, trailing_days
from aislemap.functions.log_fields import DEFAULT_LOG_RULES, LogRules
from aislemap.operators import events, scoring
from aislemap.plans.business_day import DEFAULT_DAY
from aislemap.sources.inputs import list_available_days, read_table, scan_days
from aislemap.sources.tables import DatedTable
from aislemap.sources.warehouse import Warehouse


def state_table(out: Warehouse) -> DatedTable:
    """Return the state table holding the click weights for each day in the window."""
    return out.dated("click_weights")


def advance_window(
    state: DatedTable, log: DataFrame, day: int, rules: LogRules = DEFAULT_LOG_RULES
) -> list[int]:
    """Advance the window to ``day`` and return the newly processed days of ``log``.

    A missing log partition stays pending and is processed when it arrives, even out of order. An
    available partition is marked done even if it has no clicks.
    """

    def compute_click_weights(days: list[int]) -> DataFrame:
        return scoring.last_click_weights(
            events.search_clicks(scan_days(log, days), rules)
        )

    done_days = state.done_days()
    pending_days = [
        d
        for d in trailing_days(max([day, *done_days]))
        if d <= day and d not in done_days
    ]
    if not state.exists():
        # Days with clicks must exist in the log, so only check the remaining days.
        state.replace_days(compute_click_weights(pending_days))
        pending_days = sorted(set(pending_days) - set(state.done_days()))
    state.backfill(
        list_available_days(scan_days(log, pending_days)), compute_click_weights
    )
    new_days = sorted(set(state.done_days()) - set(done_days))
    state.expire(day, WINDOW_DAYS)
    return new_days


def current_item_scores(state: DatedTable, day: int) -> DataFrame:
    """Compute item scores as of the end of ``day``; ``state`` must be advanced to that day."""
    if max(state.done_days(), default=day) > day:
        raise ValueError(
            f"the state has moved past {day} and has dropped days of its window"
        )
    return scoring.query_item_scores(state.read(trailing_days(day)), end_of_day_ms(day))


def incremental_item_scores(
    spark: SparkSession,
    data_dir: str,
    day: int = add_days(DEFAULT_DAY, 1),
    out_dir: str | None = None,
    catch_up_days: int = 3,
) -> DataFrame:
    """Process the last ``catch_up_days`` business days and return the scores as of ``day``.

    Only the initial run reads the full window. On restart, completed days are skipped.
    """
    state = state_table(Warehouse(spark, out_dir))
    log = read_table(spark, data_dir, "search_log")
    for business_day in trailing_days(day, catch_up_days):
        advance_window(state, log, business_day)
    return current_item_scores(state, day)
