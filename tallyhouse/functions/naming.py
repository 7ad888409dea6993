"""Validation and case conversion for table and column names."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import translate

SAFE_NAME_PATTERN = "[A-Za-z0-9_]+"


def to_camel_case(name: str) -> str:
    """Convert a database column name to camel case: ``SKU_NAME`` becomes ``skuName``."""
    head, *rest = name.lower().split("_")
    return head + "".join(word[:1].upper() + word[1:] for word in rest)


def is_safe_name(name: str) -> bool:
    """Return whether a name from input data is safe to use as a table or column name."""
    return re.fullmatch(SAFE_NAME_PATTERN, name) is not None


def lowercase_ascii(name: Column) -> Column:
    """Lowercase the ASCII letters in a name without loading the Unicode case mapping tables."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)
