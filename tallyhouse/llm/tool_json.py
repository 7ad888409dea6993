"""Lossless parsing and canonical serialization of tool call JSON."""

from __future__ import annotations

import json
from decimal import Decimal

_MAX_DEPTH = 100


def parse_json(text: str):
    """Parse JSON text, reading numbers as ``Decimal``.

    Raises ``ValueError`` if the text cannot be parsed or serialized back to UTF-8. This includes
    unpaired surrogates and nesting deeper than 100 levels.
    """

    def reject_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except (RecursionError, ArithmeticError) as error:
        raise ValueError(
            "the JSON is nested too deeply or its numbers are too large"
        ) from error
    _check_serializable(value, _MAX_DEPTH)
    return value


def _check_serializable(value, remaining_depth: int) -> None:
    if isinstance(value, str):
        value.encode()
    elif isinstance(value, dict | list):
        if not remaining_depth:
            raise ValueError("the JSON is nested too deeply")
        for item in [*value, *value.values()] if isinstance(value, dict) else value:
            _check_serializable(item, remaining_depth - 1)


def canonical(value) -> str:
    """Serialize a parsed value with sorted keys, no whitespace, minimal escaping and full precision."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return _canonical_number(value)
    return json.dumps(value, ensure_ascii=False)


def _canonical_number(number: Decimal) -> str:
    if not number:
        return "0"
    mantissa, separator, exponent = format(
        number, "f" if -7 < number.adjusted() < 21 else "e"
    ).partition("e")
    return (
        (mantissa.rstrip("0").rstrip(".") if "." in mantissa else mantissa)
        + separator
        + exponent
    )
