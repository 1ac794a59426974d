"""Parsing of the text value of a record by its element's value type.

Patterns use ``\\A`` and ``\\z`` so that the whole text must match: Java's
``$`` would also accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hmis_analytics.functions.columns import as_column

# Texts read as true and as false for BOOLEAN elements.
TRUE_TEXTS = ["true", "True", "1"]
FALSE_TEXTS = ["false", "False", "0"]

COUNT_PATTERN = r"\A[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Value types that have a parser; every other type gives a NULL typed value.
PARSED_TYPES = ["BOOLEAN", "INTEGER_ZERO_OR_POSITIVE", "NUMBER", "PERCENTAGE"]



def followup_flag(text: Column | str) -> Column:
    """``true``/``false`` in any letter case; anything else is NULL."""
    lowered = F.lower(as_column(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def parse_boolean(raw: Column | str) -> Column:
    """1.0 for a true text, 0.0 for a false text, else NULL."""
    raw = as_column(raw)
    return F.when(raw.isin(TRUE_TEXTS), F.lit(1.0)).when(raw.isin(FALSE_TEXTS), F.lit(0.0))


def parse_count(raw: Column | str) -> Column:
    """ASCII digits only, as a 32-bit integer; overflow gives NULL."""
    raw = as_column(raw)
    return F.when(raw.rlike(COUNT_PATTERN), raw.try_cast("int"))


def parse_number(raw: Column | str) -> Column:
    """Optional minus, digits, optional dot and digits, as a double."""
    raw = as_column(raw)
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


# Parser of each value type; types not listed give a NULL typed value.
DEFAULT_PARSERS = {
    "BOOLEAN": parse_boolean,
    "INTEGER_ZERO_OR_POSITIVE": parse_count,
    "NUMBER": parse_number,
    "PERCENTAGE": parse_number,
}


def typed_value(
    raw: Column | str = "raw_value",
    value_type: Column | str = "valueType",
    parsers: dict | None = None,
) -> Column:
    """The record's value as a double under its element's value type.

    ``parsers`` maps value types to parsers (text column to number column);
    the default reads BOOLEAN, INTEGER_ZERO_OR_POSITIVE, NUMBER and
    PERCENTAGE, so INTEGER, TRUE_ONLY and text types stay NULL.
    """
    raw, vt = as_column(raw), as_column(value_type)
    expr = None
    for kind, parse in (parsers or DEFAULT_PARSERS).items():
        value = parse(raw).cast("double")
        expr = F.when(vt == kind, value) if expr is None else expr.when(vt == kind, value)
    return (expr if expr is not None else F.lit(None)).cast("double")
