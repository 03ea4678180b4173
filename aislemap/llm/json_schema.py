"""Validate variant values against a JSON Schema using a single column expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

# Maps each limit keyword to the JSON type it applies to and its comparison operator.
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Maps each JSON type to a regex matching the prefix of its Spark variant type name.
VARIANT_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's distinct ``schema`` violations, formatted like ``$.days: maximum``.

    A missing value has no violations. Unsupported keywords raise an error when the expression is
    built, so that values never pass unchecked.
    """
    unsupported = (
        schema.keys()
        - LIMIT_KEYWORDS.keys()
        - STRUCTURAL_KEYWORDS
        - ANNOTATION_KEYWORDS
    )
    if unsupported:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    value_violations = [
        when(~is_valid, f"{path}{rule}")
        for rule, is_valid in _value_checks(value, schema)
    ]
    empty_array = array().cast("array<string>")
    violation_arrays = [
        array(*value_violations).cast("array<string>"),
        *_nested_violations(value, schema, path),
    ]
    return array_distinct(
        array_compact(concat(*[coalesce(arr, empty_array) for arr in violation_arrays]))
    )


def _value_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield ``(rule, is_valid)`` for each top-level rule; ``is_valid`` is null if inapplicable."""
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", reduce(
            operator.or_, [_has_json_type(value, name) for name in json_types]
        )
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(item)))) for item in schema["enum"]
        ]
        yield ": enum", to_json(value).isin(allowed)
    if "pattern" in schema:
        yield ": pattern", _cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    for keyword in sorted(schema.keys() & LIMIT_KEYWORDS.keys()):
        json_type, compare = LIMIT_KEYWORDS[keyword]
        yield f": {keyword}", compare(_measure(value, json_type), schema[keyword])
    for name in schema.get("required", ()):
        yield f".{name}: required", map_contains_key(_object_members(value), name)
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", array_size(
            _additional_property_values(value, schema)
        ) == 0


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield violations for the value's object properties and array items."""

    def validate_items(values: Column, subschema: Mapping, suffix: str) -> Column:
        return flatten(
            transform(
                values, lambda item: find_violations(item, subschema, path + suffix)
            )
        )

    for name, subschema in schema.get("properties", {}).items():
        yield validate_items(array(_object_members(value)[name]), subschema, f".{name}")
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_items(
            _additional_property_values(value, schema),
            schema["additionalProperties"],
            ".*",
        )
    if "items" in schema:
        yield validate_items(
            _cast_if_type(value, "array", "array<variant>"), schema["items"], "[*]"
        )


def _has_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_json_type(value, "number") & (_measure(value, "number") % 1 == 0)
    return schema_of_variant(value).rlike(f"^({VARIANT_TYPES[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return when(
        _has_json_type(value, json_type), try_variant_get(value, "$", spark_type)
    )


def _measure(value: Column, json_type: str) -> Column:
    if json_type == "string":
        return length(_cast_if_type(value, json_type, "string"))
    if json_type == "array":
        return array_size(_cast_if_type(value, json_type, "array<variant>"))
    return _cast_if_type(value, json_type, "double")


def _object_members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _additional_property_values(value: Column, schema: Mapping) -> Column:
    declared = list(schema.get("properties", ()))
    return map_values(
        map_filter(_object_members(value), lambda name, _: ~name.isin(declared))
    )
