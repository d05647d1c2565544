"""JSON Schema validation, compiled to Spark SQL expressions over ``VARIANT``."""

import json
import operator
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.llm.documents import let

Schema = Mapping[str, object]

# Regex patterns matching the start of each JSON type's canonical text.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "true|false",
    "null": "null",
    "number": "[-0-9]",
}

# Maps each range or size keyword to its JSON type and the comparison that detects a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_VALIDATION_KEYWORDS = {"type", "enum", "pattern", "anyOf", "items", *_LIMITS}
_VALIDATION_KEYWORDS |= {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


class _ParsedVariant(NamedTuple):
    """A variant with its JSON text and field map, computed once and shared across rules."""

    variant: Column
    json: Column
    fields: Column


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's distinct schema violations as ``path: keyword``; empty for SQL null.

    Unsupported keywords raise ``ValueError`` up front, so that no rule is silently skipped.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"The schema at {path} has unsupported keywords: {sorted(unsupported)}"
        )

    def validate(*representations: Column) -> Column:
        parsed = _ParsedVariant(*representations)
        violations = [
            F.when(failed, f"{path}: {rule}")
            for rule, failed in _build_rule_checks(parsed, schema)
        ]
        return F.concat(
            _compact_string_array(violations),
            *_find_nested_violations(parsed, schema, path),
        )

    def validate_if_not_null(variant: Column) -> Column:
        violations = let(
            validate,
            variant,
            F.to_json(variant),
            variant.try_cast("map<string, variant>"),
        )
        return F.when(variant.isNotNull(), F.array_distinct(violations)).otherwise(
            _compact_string_array([])
        )

    return let(validate_if_not_null, value)


def _build_rule_checks(
    value: _ParsedVariant, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield each top-level rule and its failure condition, which is null for inapplicable types."""
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~F.array_contains(
            F.array(*(_is_json_type(value, type_name) for type_name in types)), True
        )
    if "enum" in schema:
        allowed_values = (
            F.to_json(F.parse_json(F.lit(json.dumps(member))))
            for member in schema["enum"]
        )
        yield "enum", ~value.json.isin(*allowed_values)
    if "pattern" in schema:
        yield "pattern", ~_cast_if_json_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    if "anyOf" in schema:
        violation_counts = (
            F.size(find_violations(value.variant, subschema))
            for subschema in schema["anyOf"]
        )
        yield "anyOf", F.array_min(F.array(*violation_counts)) > 0
    for keyword, (json_type, violates_limit) in _LIMITS.items():
        if keyword in schema:
            yield keyword, violates_limit(
                _get_value_or_size(value, json_type), schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.map_contains_key(value.fields, name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.array_size(
            _get_additional_property_values(value, schema)
        ) > 0


def _find_nested_violations(
    value: _ParsedVariant, schema: Schema, path: str
) -> Iterator[Column]:
    for name, subschema in schema.get("properties", {}).items():
        yield find_violations(
            F.try_element_at(value.fields, F.lit(name)), subschema, f"{path}.{name}"
        )
    if "items" in schema:
        yield _find_element_violations(
            _get_array_items(value), schema["items"], f"{path}[]"
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        yield _find_element_violations(
            _get_additional_property_values(value, schema),
            additional_schema,
            f"{path}.*",
        )


def _find_element_violations(values: Column, schema: Schema, path: str) -> Column:
    violations = F.transform(
        values, lambda element: find_violations(element, schema, path)
    )
    return F.coalesce(F.flatten(violations), _compact_string_array([]))


def _is_json_type(value: _ParsedVariant, json_type: str) -> Column:
    if json_type == "integer":
        return F.coalesce(_get_value_or_size(value, "number") % 1 == 0, F.lit(False))
    return value.json.rlike(f"^(?:{_TYPE_PATTERNS[json_type]})")


def _cast_if_json_type(value: _ParsedVariant, json_type: str, sql_type: str) -> Column:
    return F.when(_is_json_type(value, json_type), value.variant.try_cast(sql_type))


def _get_value_or_size(value: _ParsedVariant, json_type: str) -> Column:
    if json_type == "number":
        return _cast_if_json_type(value, "number", "double")
    if json_type == "string":
        return F.length(_cast_if_json_type(value, "string", "string"))
    return F.array_size(_get_array_items(value))


def _get_array_items(value: _ParsedVariant) -> Column:
    return value.variant.try_cast("array<variant>")


def _get_additional_property_values(value: _ParsedVariant, schema: Schema) -> Column:
    declared = list(schema.get("properties", ()))
    return F.map_values(
        F.map_filter(value.fields, lambda name, _: ~name.isin(declared))
    )


def _compact_string_array(values: Iterable[Column]) -> Column:
    return F.array_compact(F.array(*values).cast("array<string>"))
