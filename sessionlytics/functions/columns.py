"""DataFrame helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    A later filter on a derived column is normally pushed below the
    projection that defines it, copying the defining expression into the
    filter; for a JSON parse that means parsing each record several times.
    Computed inside a one-row generator, the columns are produced once and
    filters above can only read them. Works on streaming frames too.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


# Outer white space removed from records: space, tab, LF, vertical tab, form feed, CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_outer(text: Column) -> Column:
    """The text without leading and trailing white space."""
    return F.trim(text, F.lit(WHITE_SPACE))


def strict_json_options(corrupt_column: str) -> dict[str, str]:
    """``from_json`` options that accept standard JSON only (no single quotes,
    no NaN or Infinity) and put unparsable records into ``corrupt_column``.
    """
    return {
        "columnNameOfCorruptRecord": corrupt_column,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }


def is_json_object_text(trimmed: Column) -> Column:
    """The trimmed text is exactly one JSON object. The parser stops after the
    first value, so text trailing an object would otherwise pass; read as the
    inside of an array, it must have one item.
    """
    items = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]")))
    return trimmed.startswith("{") & trimmed.endswith("}") & F.coalesce(items == 1, F.lit(False))
