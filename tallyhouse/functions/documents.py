"""Parse and rewrite schemaless JSON without losing unknown fields or numeric precision.

Text is parsed once into a *document* (a variant), and fields are then extracted by path. A variant
would drop the trailing zero of 2.10 and convert 1e2 to a double. To avoid this, every number other
than a plain integer is stored as a marker-prefixed string and restored in its original format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    get,
    is_variant_null,
    length,
    lit,
    map_concat,
    map_filter,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import as_integer, plain_number

_ROOT_PATH = "$[0]"

# Two Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "﷐﷯"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?!-0)-?[0-9]{1,38}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})(?=\s*[,\]}}])'
)
_MARKED_NUMBER = rf'"{_NUMBER_MARKER}({_NUMBER})"|\A{_NUMBER_MARKER}(?={_NUMBER}\z)'


def parse_structure(text: Column) -> Column:
    """Parse exactly one JSON value, or return null. Numbers keep their type but not their format.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel hash, and accepted only if the second element is that hash.
    """
    return _parse_with_sentinel(text, xxhash64(text))


def parse_document(text: Column) -> Column:
    """Like :func:`parse_structure`, but preserve number formats for this module's accessors."""
    marked = regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return _parse_with_sentinel(marked, xxhash64(text))


def _parse_with_sentinel(text: Column, sentinel: Column) -> Column:
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    valid = F.filter(
        array(parsed), lambda arr: try_variant_get(arr, "$[1]", "long") == sentinel
    )
    return get(valid, 0)


def _strip_number_markers(text: Column) -> Column:
    return regexp_replace(text, _MARKED_NUMBER, "$1")


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object."""
    return parse_structure(text).isNotNull() & text.rlike(r"\A\s*\{")


def _get_variant_field(document: Column, path: str, data_type: str) -> Column:
    return try_variant_get(
        document, f"{_ROOT_PATH}.{path}" if path else _ROOT_PATH, data_type
    )


def get_variant(document: Column, path: str = "") -> Column:
    """Return the value at a dotted path as a variant; null only if the path is missing."""
    return _get_variant_field(document, path, "variant")


def get_string(document: Column, path: str) -> Column:
    """Return the value at a dotted path as a string, or null if the path is missing.

    Strings are unquoted, and numbers keep their original format.
    """
    return _strip_number_markers(_get_variant_field(document, path, "string"))


def get_integer(document: Column, path: str) -> Column:
    """Return the integer at a dotted path, quoted or not, or null for any other value."""
    return as_integer(_get_variant_field(document, path, "string"))


def get_array(document: Column, path: str) -> Column:
    """Return the array at a dotted path as an array of variants, or null if not an array."""
    return _get_variant_field(document, path, "array<variant>")


def get_map(document: Column, path: str = "") -> Column:
    """Return the object at a dotted path as a string-to-variant map, or null if not an object."""
    return _get_variant_field(document, path, "map<string,variant>")


def get_nested_string(value: Column, path: str) -> Column:
    """Like :func:`get_string`, but for a variant already extracted from a document."""
    return _strip_number_markers(try_variant_get(value, f"$.{path}", "string"))


def to_json_string(value: Column) -> Column:
    """Serialize a document's variant, or a map of them, to JSON with original number formats."""
    return _strip_number_markers(to_json(value))


def text_fields(text: Column) -> Column:
    """Parse a JSON object into a map of strings, or null if the text is not exactly one object.

    Explicit nulls stay in the map to distinguish them from missing keys. Numbers keep their
    original format, so 12.50 stays 12.50.
    """
    return transform_values(
        _get_variant_field(parse_document(text), "", "map<string,string>"),
        lambda _, value: when(
            value.contains(_NUMBER_MARKER), _strip_number_markers(value)
        ).otherwise(value),
    )


def plain_fields(text: Column) -> Column:
    """Like :func:`text_fields`, but normalize numbers to plain notation: 1.50e1 becomes 15."""

    def normalize_value(_: Column, value: Column) -> Column:
        number = substr(value, lit(len(_NUMBER_MARKER) + 1))
        return when(value.startswith(_NUMBER_MARKER), plain_number(number)).otherwise(
            _strip_number_markers(value)
        )

    return transform_values(
        _get_variant_field(parse_document(text), "", "map<string,string>"),
        normalize_value,
    )


def canonical_object(text: Column) -> Column:
    """Canonicalize a JSON object: sort keys, drop top-level nulls and normalize numbers."""

    def normalize_segment(segment: Column, index: Column) -> Column:
        number = substring_index(segment, '"', 1)
        suffix = substr(segment, length(number) + 2)
        return when(index == 0, segment).otherwise(concat(plain_number(number), suffix))

    members = get_map(parse_document(text))
    marked = to_json(map_filter(members, lambda _, value: ~is_variant_null(value)))
    return array_join(
        transform(split(marked, f'"{_NUMBER_MARKER}'), normalize_segment), ""
    )


def set_map_entry(members: Column, key: str, value: Column) -> Column:
    """Set ``key`` to a variant in a map of object members, replacing any existing entry."""
    other_members = map_filter(members, lambda name, _: name != key)
    return map_concat(other_members, create_map(lit(key), value))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value extracted from a :func:`parse_structure` result.

    The type is one of object, array, string, boolean, null or number.
    """
    type_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = create_map(
        *[lit(item) for pair in type_by_first_char.items() for item in pair]
    )
    return coalesce(type_map[substring(to_json(value), 1, 1)], lit("number"))
