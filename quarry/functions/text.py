"""Column expressions for splitting and checking delimited text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never ship rows to Python.

Two splitting rules occur in the inputs:

* ``pieces``: every piece between separators, empty ones included
  (``"a,,b,"`` has four pieces).
* ``fields``: the same, but trailing empty pieces are dropped, so a line of
  separators only, or an empty line, has no fields (``"a\\t\\tb\\t"`` has
  three fields). Log lines written by hand-rolled writers often end with a
  stray separator, and this rule ignores it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must be escaped to be taken literally in a Java regex.
_REGEX_SPECIALS = set("\\^$.|?*+()[]{}")

INTEGER_PATTERN = r"^-?[0-9]+\z"
NON_NEGATIVE_INTEGER_PATTERN = r"^[0-9]+\z"


def _up_to(most: int) -> str:
    """A pattern for the numbers from 0 to ``most``, leading zeros allowed."""
    digits = str(most)
    lower = [f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}" for i, d in enumerate(digits) if d > "0"]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(lower)}|{digits})"


# Numbers that fit a bigint.
COUNT_PATTERN = _up_to(2**63 - 1)
LONG_PATTERN = f"(?:{COUNT_PATTERN}|-{_up_to(2**63)})"
INTEGER_LIST_PATTERN = f"^{LONG_PATTERN}(?:,{LONG_PATTERN})*\\z"


def literal_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in sep)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every piece."""
    return F.split(_col(c), literal_regex(sep), -1)


def fields(c: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    An empty line, or one made only of separators, gives an empty array. The
    trailing pieces are cut by length arithmetic (each trailing separator
    makes one empty piece), which costs far less than a regex rewrite.
    """
    if len(sep) != 1:
        raise ValueError("fields() takes a one-character separator")
    col = _col(c)
    parts = F.split(col, literal_regex(sep), -1)
    kept_length = F.length(F.rtrim(col, F.lit(sep)))
    trailing = F.length(col) - kept_length
    return F.when(kept_length == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, F.lit(1), F.size(parts) - trailing)
    )


def tokens(c: Column | str) -> Column:
    """Words of a line: fields split on single spaces (U+0020)."""
    return fields(c, " ")


def field_at(arr: Column, index: int) -> Column:
    """0-based element, negative counting from the end; NULL when absent."""
    if index >= 0:
        return F.try_element_at(arr, F.lit(index + 1))
    return F.try_element_at(arr, F.lit(index))


def is_integer(c: Column) -> Column:
    """True when the text is an optional minus and decimal digits that fit a long."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_int32(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_non_negative_integer(c: Column) -> Column:
    return c.rlike(NON_NEGATIVE_INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_money(c: Column) -> Column:
    """Digits with an optional point and one or two decimals (``12``, ``12.5``, ``12.50``)."""
    return c.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z") & c.try_cast("decimal(18,2)").isNotNull()


def is_decimal_number(c: Column) -> Column:
    """An optionally signed decimal number such as ``-3``, ``4.60`` or ``.5``."""
    return c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z") & c.try_cast("decimal(18,2)").isNotNull()


def integer_list(c: Column) -> Column:
    """Comma list of integers to ``array<bigint>`` in written order, repeats kept.

    A native array cast, so the expression stays inside generated code.
    """
    return F.split(c, ",", -1).try_cast("array<bigint>")


def is_integer_list(c: Column) -> Column:
    """A comma list of integers that each fit a long.

    Checked by one regex: up to 18 digits always fit, and 19 digits fit when
    the first is 1..8 (values from 9e18 up to the long maximum are refused).
    """
    return c.rlike(INTEGER_LIST_PATTERN)


def code_points(c: Column | str) -> Column:
    """The Unicode code points of a string, one element each."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def parse_time(c: Column, pattern: str, shape: str) -> Column:
    """Timestamp from text that matches ``shape`` and is a real date and time, else NULL."""
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))


def parse_date(c: Column, pattern: str, shape: str) -> Column:
    ts = F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))
    return F.to_date(ts)


def utc_instant(moment) -> Column:
    """A timestamp literal for a naive ``datetime`` read as UTC, whatever the session's zone."""
    return F.make_timestamp(
        F.lit(moment.year), F.lit(moment.month), F.lit(moment.day), F.lit(moment.hour), F.lit(moment.minute),
        F.lit(moment.second + moment.microsecond / 1_000_000).cast("decimal(16,6)"), F.lit("UTC"),
    )


def ensure_suffix(c: Column, suffix: str) -> Column:
    """The text with ``suffix`` appended unless it already ends with it."""
    return F.when(c.endswith(suffix), c).otherwise(F.concat(c, F.lit(suffix)))
