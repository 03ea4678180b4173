"""Daily pipeline: runs all jobs for a business day, from the raw tables to the serving tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import WINDOW_DAYS, trailing_days
from aislemap.functions.log_fields import DEFAULT_LOG_RULES, LogRules
from aislemap.operators import brands, scoring
from aislemap.parallel import for_each
from aislemap.plans import (
    catalog,
    dictionaries,
    incremental,
    predictions,
    publishing,
    traffic,
)
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.files import Location
from aislemap.sources.inputs import RAW_TABLES, InputError, check_schemas
from aislemap.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = pa.schema(
    {
        "job": pa.string(),
        "state": pa.string(),
        "pt": pa.int64(),
        "n_rows": pa.int64(),
        "lacking": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class RunContext:
    """Context passed to every pipeline step."""

    facts: BusinessDay
    out: Warehouse
    dictionary: DataFrame | None = None
    grader: str = "entropy"
    lexicon: DataFrame | None = None
    # Intermediate results shared with downstream steps in the same attempt.
    shared: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Step:
    """A single job in the pipeline.

    Attributes:
        inputs: The input tables it depends on, directly or through upstream steps.
        store: Writes its output tables for the run's day.
        result: Reads back its output for a given day.
        early: Whether to run in the first phase. Set for steps that read only input tables and
            whose results other steps can reuse.
    """

    inputs: tuple[str, ...]
    store: Callable[[RunContext], object]
    result: Callable[[RunContext, int], DataFrame]
    early: bool = False


def _make_table_reader(name: str) -> Callable[[RunContext, int], DataFrame]:
    return lambda run, _: run.out.table(name).read()


def _dictionary(corpus: str, build: Callable[..., DataFrame], days: int) -> Step:
    def read_result(run: RunContext, day: int) -> DataFrame:
        table = dictionaries.dictionary_table(run.out, corpus, run.lexicon)
        return table.read(trailing_days(day, days))

    inputs = (dictionaries.CORPORA[corpus],)
    return Step(
        inputs, lambda run: build(run.facts, run.out, corpus, run.lexicon), read_result
    )


def _make_level_scores_writer(
    store: Callable[[Warehouse, DataFrame], DataFrame],
) -> Callable[[RunContext], object]:
    return lambda run: store(run.out, predictions.read_level_scores(run.out))


def _score_categories(run: RunContext) -> None:
    dictionary = run.dictionary
    if dictionary is None:
        dictionary = dictionaries.dictionary_table(run.out, "query", run.lexicon).read()
    scores = run.facts.category_scores(dictionary, run.shared.get("item_scores"))
    predictions.archive_category_scores(run.out, scores, run.facts.day, rebuild=True)


def _get_scored_pairs(run: RunContext, day: int) -> DataFrame:
    """Return distinct keyword-category pairs to report, since computed term weights vary by day."""
    return (
        run.out.dated("query_category_scores")
        .read([day])
        .select("key_word", "cid")
        .distinct()
    )


def _score_levels(run: RunContext) -> None:
    scores = run.out.dated("query_category_scores").read([run.facts.day])
    levels = run.out.table("category_levels").read()
    predictions.store_level_scores(run.out, scoring.query_level_scores(scores, levels))


def _publish(run: RunContext) -> None:
    publishing.publish(
        run.out, predictions.read_level_scores(run.out), run.facts.day, run.grader
    )


def _build_brand_profiles(run: RunContext) -> None:
    levels = run.out.table("category_levels").read()
    catalog.store_brand_profiles(
        run.out, brands.grade_brand_categories(run.facts.alias_counts, levels)
    )


def _advance_item_scores(run: RunContext) -> None:
    state = incremental.state_table(run.out)
    facts = run.facts
    is_initial_load = not state.exists()
    incremental.advance_window(state, facts.table("search_log"), facts.day, facts.rules)
    # Weights from earlier attempts are not shared, because the log may have been corrected since.
    if is_initial_load and facts.options == scoring.STANDARD_OPTIONS:
        run.shared["item_scores"] = incremental.current_item_scores(state, facts.day)


_LEVEL_INPUTS = ("search_log", "item_snapshot", "category_snapshot")

# Each step reads only the input tables and the outputs of earlier phases.
PHASES: list[dict[str, Step]] = [
    {
        "category_levels": Step(
            ("category_snapshot",),
            lambda run: catalog.store_levels(run.out, run.facts),
            _make_table_reader("category_levels"),
        ),
        "query_term_dictionary": _dictionary(
            "query", dictionaries.fill_window, WINDOW_DAYS
        ),
        "title_term_dictionary": _dictionary(
            "title", dictionaries.fill_window, WINDOW_DAYS
        ),
        "category_term_dictionary": _dictionary(
            "category", dictionaries.rebuild_day, 1
        ),
        "brand_term_dictionary": _dictionary("brand", dictionaries.rebuild_day, 1),
        "daily_click_context": Step(
            ("search_log",),
            lambda run: traffic.store_click_context(run.out, run.facts),
            _make_table_reader("daily_click_context"),
        ),
    },
    {
        "query_category_scores": Step(
            ("search_log", "item_snapshot"), _score_categories, _get_scored_pairs
        ),
        "brand_category_profiles": Step(
            ("item_snapshot", "brand_snapshot", "category_snapshot"),
            _build_brand_profiles,
            _make_table_reader("brand_category_profiles"),
        ),
    },
    {
        "query_level_scores": Step(
            _LEVEL_INPUTS,
            _score_levels,
            lambda run, _: predictions.read_level_scores(run.out),
        )
    },
    {
        "query_profiles": Step(
            _LEVEL_INPUTS,
            _make_level_scores_writer(predictions.store_query_profiles),
            _make_table_reader("query_profiles_by_rowkey"),
        ),
        "publish_predictions": Step(
            _LEVEL_INPUTS,
            _publish,
            lambda run, _: publishing.serving_table(run.out).read(),
        ),
        "top_leaf_categories": Step(
            _LEVEL_INPUTS,
            _make_level_scores_writer(predictions.store_top_leaves),
            _make_table_reader("top_leaf_categories"),
        ),
        "demo_query_sample": Step(
            _LEVEL_INPUTS,
            _make_level_scores_writer(publishing.publish_sample),
            lambda run, _: publishing.sample_table(run.out).read(),
        ),
    },
]

# Optional extra phase for deployments that also maintain the two incremental tables.
INCREMENTAL_PHASE = {
    "title_dictionary_merge": Step(
        ("product_snapshot",),
        lambda run: dictionaries.merge_titles(run.out, run.facts),
        lambda run, _: dictionaries.current_titles(run.out).read(),
    ),
    "incremental_item_scores": Step(
        ("search_log",),
        _advance_item_scores,
        lambda run, day: incremental.current_item_scores(
            incremental.state_table(run.out), day
        ),
        early=True,
    ),
}


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
    dictionary: DataFrame | None = None,
    options: scoring.ScoringOptions = scoring.STANDARD_OPTIONS,
    require_inputs: bool = False,
    jobs_at_once: int = 4,
    rules: LogRules = DEFAULT_LOG_RULES,
    grader: str = "entropy",
    lexicon: DataFrame | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a business day's jobs in dependency order, and report ``job, pt, n_rows``.

    Scoring uses the query dictionary written by this run, unless a ``dictionary`` is given. With a
    ``lexicon``, the stored dictionaries contain its words instead of tokens. The log is parsed
    using ``rules``, and predictions are published using ``grader``. If ``database`` is set, every
    table is registered in the Spark catalog.

    A job with an input missing for the day is left waiting (see ``run_steps``) and reports 0 rows.
    With ``require_inputs``, missing inputs raise ``InputError`` before anything is written.
    """
    facts = BusinessDay(spark, data_dir, day, options, rules)
    check_schemas(spark, data_dir, RAW_TABLES)
    if require_inputs and (missing := facts.lacking(*RAW_TABLES)):
        raise InputError(f"no rows for {day} in {', '.join(missing)}")
    run = RunContext(
        facts, Warehouse(spark, out_dir, database), dictionary, grader, lexicon
    )
    return run_steps(run, PHASES, jobs_at_once).selectExpr(
        "job", f"{day:d}L AS pt", "if(state = 'done', n_rows, 0) AS n_rows"
    )


def run_steps(
    run: RunContext, phases: Sequence[dict[str, Step]], jobs_at_once: int = 4
) -> DataFrame:
    """Run one attempt for a business day, and report ``job, state, pt, n_rows, lacking``.

    A job is 'waiting' if any of its inputs has no rows for the day; ``lacking`` lists them. It
    writes nothing, and its tables stay readable as of ``pt``, its last completed day. Other jobs
    run and are marked 'done'. The attempt stops at the first failure; a retry skips completed jobs.
    """
    run = replace(run, shared={})
    day = run.facts.day
    marker_dir = _get_marker_folder(run.out, run.facts.day)
    steps = {name: step for phase in phases for name, step in phase.items()}
    missing_tables = run.facts.lacking(*RAW_TABLES)

    def run_step(name: str) -> list[str]:
        step = steps[name]
        marker = marker_dir / f"{name}.json"
        missing = []
        if marker.exists():
            logger.info("%s is done for %s", name, day)
        elif missing := [table for table in step.inputs if table in missing_tables]:
            logger.warning("%s waits for %s in %s", name, day, ", ".join(missing))
        else:
            logger.info("running %s for %s", name, day)
            step.store(run)
            marker.create_text(json.dumps({"job": name, "pt": day}))
        return missing

    def get_status(name: str) -> dict:
        step, missing = steps[name], missing_by_step[name]
        last_day = _last_finished_day(run.out, name) if missing else day
        n_rows = step.result(run, last_day).count() if last_day else 0
        state = "waiting" if missing else "done"
        return {
            "job": name,
            "state": state,
            "pt": last_day,
            "n_rows": n_rows,
            "lacking": missing,
        }

    missing_by_step = {}
    for phase in phases:
        ready = [name for name, step in steps.items() if name in phase or step.early]
        pending = [name for name in ready if name not in missing_by_step]
        missing_by_step |= for_each(run.facts.spark, pending, run_step, jobs_at_once)
    report = list(for_each(run.facts.spark, steps, get_status, jobs_at_once).values())
    if marker_dir.exists():
        run.out.record_retired_folders()
    return run.facts.spark.createDataFrame(pa.Table.from_pylist(report, _STATUS_SCHEMA))


def _get_marker_folder(out: Warehouse, day: int) -> Location:
    """Return the directory for the day's completion markers.

    Only the latest attempt is resumed, since a run for another day overwrites this day's tables.
    """
    attempts = (out.root / "done").children()
    can_resume = attempts and attempts[-1].endswith(f"-{day}")
    return (
        out.root
        / "done"
        / (attempts[-1] if can_resume else f"{len(attempts):06d}-{day}")
    )


def _last_finished_day(out: Warehouse, job: str) -> int | None:
    for attempt in reversed((out.root / "done").children()):
        if (out.root / "done" / attempt / f"{job}.json").exists():
            return int(attempt.partition("-")[2])
    return None
