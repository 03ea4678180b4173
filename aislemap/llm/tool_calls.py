"""Formatting chats that use tools, from built-in functions alone.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may make ``tool_calls``, an array of
structs of ``id``, ``name``, JSON ``arguments`` and optionally the ids that the call ``depends_on``.
If it has a ``tool_call_id`` or the role ``tool``, its text is a result. Both columns may be absent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from aislemap.llm.columns import bind_once
from aislemap.llm.json_schema import find_violations
from aislemap.llm.runtime import materialise_and_free_shuffles
from aislemap.operators.groups import join_groups

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
# Within a level of calls, all the calls come before their results.
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """A row for each message, call and result: ``conv_id, place, type, json, problems``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``place`` sorts a chat
    topologically: a message, then those of its calls that wait for no other, then their results,
    however late they were logged, then the calls that waited for those, and so on. ``json`` is
    canonical: keys sorted at every depth, no white space, and no null fields but in arguments.

    Nothing is dropped for being wrong. ``problems`` names what is:

    - ``missing_id``, ``duplicate_id``: of calls with one id, only the earliest is linked.
    - ``unknown_tool``, ``malformed_arguments``, or what the arguments break of the schema.
    - ``unanswered``, ``unknown_dependency``, ``later_dependency``, and ``cyclic_dependency`` for
      calls in or behind a cycle, which come last in their message.
    - ``orphan_result`` and ``duplicate_result``, which stay at their own turn.

    Wholly repeated messages count once. A hash of the content orders equal turns, and null turns
    come first. Messages with a null ``conv_id`` are one chat. Null arguments are an empty object.
    """
    # Stored, these are computed once, and each join below reads only the columns that it needs.
    messages = materialise_and_free_shuffles(_deduplicate_messages(messages))
    is_result = col("id").isNotNull() | col("role").eqNullSafe("tool")
    results = messages.filter(is_result)
    calls = messages.select(
        "conv_id", "at", inline(_with_dependency_levels(col("calls")))
    )
    calls = materialise_and_free_shuffles(
        calls.withColumn("place", _place(CALL, col("level"), col("position")))
    )
    links = materialise_and_free_shuffles(_match_calls_to_results(calls, results))
    said = messages.filter(~is_result).select(
        "conv_id",
        _place(MESSAGE).alias("place"),
        *_item_columns(MESSAGE, array(), content=col("text"), role=col("role")),
    )
    return said.union(_call_items(calls, links, tools)).union(
        _result_items(results, links)
    )


def serialise_chats(
    items: DataFrame, turns_per_part: int = 1024, items_per_part: int = 8192
) -> DataFrame:
    """Join linked items into one canonical ``json`` record per chat, with counts and ``problems``.

    So that no record is unbounded, a chat goes on in a further ``part`` after every
    ``turns_per_part`` turn numbers. A part with more than ``items_per_part`` items, which takes
    very many equal or null turns, is dealt by message into several rows, told apart by ``share``.
    """
    turn = coalesce(col("place.turn"), lit(0))
    items = items.withColumn("part", floor(turn / turns_per_part))
    n_shares = ceil(count("*") / items_per_part).alias("n_shares")
    crowded = items.groupBy("conv_id", "part").agg(n_shares).filter("n_shares > 1")
    share = zeroifnull(pmod("place.message", "n_shares")).alias("share")
    ordered = sort_array(collect_list(struct("place", "json")))["json"]
    return (
        join_groups(items, crowded, ["conv_id", "part"], "left")
        .groupBy("conv_id", "part", share)
        .agg(
            concat(lit('{"items":['), array_join(ordered, ","), lit("]}")).alias(
                "json"
            ),
            *[
                count_if(col("type") == t).alias(f"n_{t}s")
                for t in (MESSAGE, CALL, RESULT)
            ],
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
        )
        .withColumn("valid", size("problems") == 0)
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, role, text, calls``, a result's ``id``, and the turn and hash in ``at``."""
    given = {field.name: field.dataType for field in messages.schema}
    calls = lit(None)
    declared = given.get("tool_calls")
    if isinstance(declared, ArrayType) and isinstance(declared.elementType, StructType):
        names = ("id", "name", "arguments", "depends_on")
        present = declared.elementType.names
        calls = transform(
            "tool_calls",
            lambda call: struct(
                *[call[n] if n in present else lit(None) for n in names]
            ),
        )
    result_id = col("tool_call_id") if "tool_call_id" in given else lit(None)
    distinct = messages.select(
        "conv_id",
        col("turn").cast("bigint"),
        col("role").cast("string"),
        col("text").cast("string"),
        calls.cast(CALLS_TYPE).alias("calls"),
        result_id.cast("string").alias("id"),
    ).distinct()
    content = xxhash64("role", isnull("text"), "text", "calls", "id")
    return distinct.withColumn("at", struct("turn", content.alias("message")))


def _with_dependency_levels(calls: Column) -> Column:
    """One message's calls with their ``position`` and ``level``, by Kahn's algorithm.

    Each step takes the calls that depend on none that is still waiting. If there are none, all
    that wait are ``cyclic``.
    """

    def step(state: Column, _: Column) -> Column:
        done, waiting = state["done"], state["waiting"]

        def advance(blocked: Column) -> Column:
            cyclic = array_min(blocked)
            level = zeroifnull(try_element_at(done, lit(-1))["level"]) + 1
            still = F.filter(waiting, lambda _, i: get(blocked, i))
            ready = F.filter(waiting, lambda _, i: ~get(blocked, i))
            taken = transform(
                when(cyclic, still).otherwise(ready),
                lambda call: call.withField("level", level).withField("cyclic", cyclic),
            )
            left = when(cyclic, ready).otherwise(still)
            return struct(concat(done, taken).alias("done"), left.alias("waiting"))

        def blocked_by(ids: Column) -> Column:
            return transform(
                waiting,
                lambda call: arrays_overlap(call["depends_on"], ids).eqNullSafe(True),
            )

        advanced = bind_once(bind_once(waiting["id"], blocked_by), advance)
        return when(size(waiting) > 0, advanced).otherwise(state)

    def numbered(call: Column, position: Column) -> Column:
        fields = [
            call[name].alias(name) for name in ("id", "name", "arguments", "depends_on")
        ]
        unplaced = lit(0).alias("level"), lit(False).alias("cyclic")
        return struct(*fields, position.alias("position"), *unplaced)

    def levelled(waiting: Column) -> Column:
        start = struct(F.slice(waiting, 1, 0).alias("done"), waiting.alias("waiting"))
        return aggregate(waiting, start, step, lambda state: state["done"])

    return bind_once(transform(calls, numbered), levelled)


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """For each ``id`` of a chat, its earliest ``call`` and, if any, where its ``answer`` is."""

    def earliest(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return (
            rows.filter("id IS NOT NULL")
            .groupBy("conv_id", "id")
            .agg(F.min(value).alias(name))
        )

    owners = earliest(calls, struct("at", "position", "level", "name"), "call")
    return _hash_join(owners, earliest(results, col("at"), "answer"))


def _hash_join(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The hash table has one row per id, however many calls or results repeat it."""
    return join_groups(rows, links.hint("shuffle_hash"), ["conv_id", "id"], "left")


def _call_items(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    needs = calls.select("conv_id", "place", "at", explode("depends_on").alias("id"))
    fault = when(col("call").isNull(), "unknown_dependency")
    fault = fault.when(col("call.at") > col("at"), "later_dependency")
    unmet = (
        _hash_join(needs, links)
        .filter(fault.isNotNull())
        .groupBy("conv_id", "place")
        .agg(collect_set(fault).alias("unmet"))
    )
    parsed = col("parsed")
    broken = array(lit("unknown_tool"))
    for name, schema in tools.items():
        broken = when(col("name") == name, find_violations(parsed, schema)).otherwise(
            broken
        )
    owns_id = (col("call.at") == col("at")) & (col("call.position") == col("position"))
    flags = array(
        when(col("id").isNull(), "missing_id"),
        when(~owns_id, "duplicate_id"),
        when(owns_id & col("answer").isNull(), "unanswered"),
        when(col("cyclic"), "cyclic_dependency"),
        when(parsed.isNull(), "malformed_arguments"),
    )
    dependencies = sort_array(array_distinct("depends_on"))
    item = _item_columns(
        CALL,
        concat(flags, broken, coalesce("unmet", array())),
        arguments=parsed,
        raw_arguments=when(parsed.isNull(), col("arguments")),
        depends_on=when(array_size("depends_on") > 0, dependencies),
        id=col("id"),
        name=col("name"),
    )
    return (
        join_groups(_hash_join(calls, links), unmet, ["conv_id", "place"], "left")
        .withColumn("parsed", try_parse_json(coalesce("arguments", lit("{}"))))
        .select("conv_id", "place", *item)
    )


def _result_items(results: DataFrame, links: DataFrame) -> DataFrame:
    call = col("call")
    fault = when(call.isNull(), "orphan_result")
    fault = fault.when(col("answer") != col("at"), "duplicate_result")
    after_call = _place(RESULT, call["level"], call["position"], call["at"])
    return _hash_join(results, links).select(
        "conv_id",
        when(fault.isNull(), after_call).otherwise(_place(RESULT)).alias("place"),
        *_item_columns(
            RESULT, array(fault), content=col("text"), id=col("id"), name=call["name"]
        ),
    )


def _place(
    kind: str,
    level: Column | int = 0,
    position: Column | int = 0,
    at: Column | None = None,
) -> Column:
    at = col("at") if at is None else at
    fields = {
        "turn": at["turn"],
        "message": at["message"],
        "level": level,
        "type": kind,
        "position": position,
    }
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _item_columns(kind: str, problems: Column, **fields: Column) -> list[Column]:
    fields["type"] = lit(kind)
    record = struct(*[fields[name].alias(name) for name in sorted(fields)])
    return [
        lit(kind).alias("type"),
        to_json(record, {"ignoreNullFields": "true"}).alias("json"),
        sort_array(array_compact(problems.cast("array<string>"))).alias("problems"),
    ]
