"""String Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a delimited line into an array of fields trimmed of spaces.

    No quoting is honoured; empty trailing fields are kept.
    """
    return F.transform(F.split(line, _regex_escape(sep), -1), lambda x: F.trim(x))


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (from 0) of an array, null when the array is too short."""
    return F.get(fields, pos)


def normalize_symbol(ticker: Column) -> Column:
    """Ticker as market-data feeds spell it: every '.' becomes '-'."""
    return F.translate(ticker, ".", "-")


def leading_token(text: Column, *delims: str) -> Column:
    """Text before the first occurrence of each delimiter, applied in order."""
    out = text
    for d in delims:
        out = F.substring_index(out, d, 1)
    return out


def concat_key(*cols: Column, sep: str = "-") -> Column:
    """A label such as ``make-year`` built from several columns."""
    return F.concat_ws(sep, *cols)


def empty_to_null(text: Column) -> Column:
    """Empty text becomes null; other text is kept as given."""
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def _regex_escape(sep: str) -> str:
    special = set(".^$*+?{}[]\\|()")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is one complete JSON value and nothing else.

    JSON readers stop after the first value; as the element of an array, text
    behind it or a second value shows. A ``]`` in the text may end that array early,
    so another element must still follow the text.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    return F.coalesce(alone & followed, F.lit(False))
