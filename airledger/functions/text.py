"""Cleaning and strict parsing of string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in the gazetteer.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
# The suffix that population sheets add to a province's name.
PROVINCE_SUFFIX = " Province"

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def null_if_missing(text: Column) -> Column:
    """Replace any of :data:`MISSING_TOKENS` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def strip_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalise_province_name(label: Column) -> Column:
    """Remove every occurrence of :data:`PROVINCE_SUFFIX` from a population sheet label, then trim it."""
    return strip_whitespace(F.replace(label, F.lit(PROVINCE_SUFFIX), F.lit("")))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number; null if invalid. A cast alone would also accept ``1d`` or ``inf``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def sql_literal(text: str) -> str:
    """Escape and quote a string for SQL clauses that cannot be parameterised, such as a table's location."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with the given DDL ``schema``; null unless it is exactly one JSON object.

    ``from_json`` alone returns partial results for truncated objects and ignores trailing content. To detect both,
    the text is wrapped in an array that ends with a sentinel (``seal``). The sentinel is the second element only
    if the text is a single well-formed value. It holds the text's hash, so the input cannot forge it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, seal bigint>>", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed), lambda elements: F.get(elements, 1)["seal"] == sentinel
    )
    return F.get(F.get(valid, 0), 0)
