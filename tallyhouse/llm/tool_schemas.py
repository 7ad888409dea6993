"""Validate tool call arguments against the tool's JSON schema.

Values and schemas must both be in the form returned by :func:`~tallyhouse.llm.tool_json.parse_json`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from operator import ge, gt, le, lt

from tallyhouse.llm.tool_json import canonical

Schema = Mapping | bool

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": Decimal,
    "number": Decimal,
    "string": str,
    "array": list,
    "object": dict,
}
# The comparison for each limit keyword, applied to a number's value or to any other type's length.
_LIMITS = {
    Decimal: {
        "minimum": ge,
        "maximum": le,
        "exclusiveMinimum": gt,
        "exclusiveMaximum": lt,
    },
    str: {"minLength": ge, "maxLength": le},
    list: {"minItems": ge, "maxItems": le},
    dict: {"minProperties": ge, "maxProperties": le},
}
# JSON Schema validation keywords that are not implemented. Ignoring them would accept invalid calls.
_UNSUPPORTED_KEYWORDS = frozenset(
    "$dynamicRef $recursiveRef contains dependencies dependentRequired dependentSchemas if "
    "multipleOf patternProperties prefixItems propertyNames unevaluatedItems "
    "unevaluatedProperties".split()
)


def iter_violations(value, root_schema: Schema) -> Iterator[str]:
    """Yield a ``path: keyword`` message for each schema violation in ``value``."""

    def is_valid(value, schema: Schema) -> bool:
        return not any(validate(value, schema, ""))

    def validate(value, schema: Schema, path: str) -> Iterator[str]:
        if isinstance(schema, bool):
            if not schema:
                yield f"{path}: not allowed"
            return
        if not any(
            _has_type(value, type_name) for type_name in _get_allowed_types(schema)
        ):
            yield f"{path}: type"
            return
        yield from (
            f"{path}: {keyword}" for keyword in _iter_violated_keywords(value, schema)
        )

        if "$ref" in schema:
            yield from validate(
                value, _resolve_pointer(schema["$ref"], root_schema), path
            )
        for subschema in schema.get("allOf", ()):
            yield from validate(value, subschema, path)
        if "anyOf" in schema and not any(
            is_valid(value, option) for option in schema["anyOf"]
        ):
            yield f"{path}: anyOf"
        if (
            "oneOf" in schema
            and sum(is_valid(value, option) for option in schema["oneOf"]) != 1
        ):
            yield f"{path}: oneOf"
        if "not" in schema and is_valid(value, schema["not"]):
            yield f"{path}: not"

        if isinstance(value, list):
            for index, item in enumerate(value):
                yield from validate(item, schema.get("items", True), f"{path}[{index}]")
        if isinstance(value, dict):
            yield from (
                f"{path}.{k}: required"
                for k in schema.get("required", ())
                if k not in value
            )
            properties = schema.get("properties", {})
            additional_properties = schema.get("additionalProperties", True)
            for name, item in value.items():
                yield from validate(
                    item, properties.get(name, additional_properties), f"{path}.{name}"
                )

    try:
        yield from validate(value, root_schema, "$")
    except RecursionError:
        yield "$: too deep to check"


def require_supported_schema(root_schema: Schema) -> None:
    """Raise ``ValueError`` if a schema has constraints that :func:`iter_violations` cannot check."""
    pending, visited_refs = [root_schema], set()
    while pending:
        schema = pending.pop()
        if isinstance(schema, bool):
            continue
        if not isinstance(schema, dict):
            raise ValueError(
                f"a schema is an object or a boolean, not {canonical(schema)}"
            )
        if unsupported := (schema.keys() & _UNSUPPORTED_KEYWORDS) | (
            set(_get_allowed_types(schema)) - _TYPES.keys()
        ):
            raise ValueError(f"cannot check {', '.join(sorted(unsupported))}")
        try:
            re.compile(schema.get("pattern", ""))
        except re.error as error:
            raise ValueError(f"cannot read the pattern {schema['pattern']}") from error

        if "$ref" in schema and schema["$ref"] not in visited_refs:
            visited_refs.add(schema["$ref"])
            pending.append(_resolve_pointer(schema["$ref"], root_schema))
        pending += schema.get("properties", {}).values()
        pending += (
            schema.get(keyword, True)
            for keyword in ("items", "additionalProperties", "not")
        )
        pending += (
            subschema
            for keyword in ("allOf", "anyOf", "oneOf")
            for subschema in schema.get(keyword, ())
        )


def _iter_violated_keywords(value, schema: Mapping) -> Iterator[str]:
    """Yield the keywords that the value itself violates, ignoring nested values and subschemas."""
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "const"
    size = len(value) if isinstance(value, str | list | dict) else value
    for keyword, is_within_limit in _LIMITS.get(type(value), {}).items():
        if keyword in schema and not is_within_limit(size, schema[keyword]):
            yield keyword
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    requires_unique_items = isinstance(value, list) and schema.get("uniqueItems")
    if requires_unique_items and len(set(map(canonical, value))) < size:
        yield "uniqueItems"


def _get_allowed_types(schema: Mapping) -> list[str]:
    type_names = schema.get("type", list(_TYPES))
    return [type_names] if isinstance(type_names, str) else type_names


def _has_type(value, type_name: str) -> bool:
    matches_type = isinstance(value, _TYPES[type_name])
    return matches_type and (
        type_name != "integer" or value == value.to_integral_value()
    )


def _resolve_pointer(pointer: str, root_schema: Schema) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/seat`` against ``root_schema``."""
    node = {"#": root_schema}
    try:
        for token in pointer.split("/"):
            key = token.replace("~1", "/").replace("~0", "~")
            node = node[int(key) if isinstance(node, list) else key]
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError(f"{pointer} names no part of the same schema") from error
    return node
