"""Column expressions used across the jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters from U+0000 to U+0020 (space and all ASCII
# control characters), the set a JVM String.trim removes.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A whole-number literal, optionally signed.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal literal with an optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Characters the network-name cleaner replaces: every digit and ; / : * ? " < > | & '
SPECIAL_CHARS_CLASS = r"""[0-9;/:*?"<>|&']"""


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, CR, spaces...)."""
    return F.regexp_replace(col(c), _EDGE_CONTROLS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after stripping characters up to U+0020."""
    return strip_controls(c) == F.lit("")


def split_fields(c: Column | str, sep: str = ",", keep_trailing: bool = True) -> Column:
    """Split on every occurrence of ``sep`` with no quote handling.

    With ``keep_trailing`` empty trailing fields are kept (``a,b,,`` has four
    fields); without it they are dropped as a plain JVM ``split`` does.
    """
    pattern = re.escape(sep)
    c = col(c)
    if not keep_trailing:
        c = F.regexp_replace(c, f"(?:{pattern})+$", "")
    return F.split(c, pattern, -1)


def field(arr: Column, i: int) -> Column:
    """The 0-based ``i``-th element of an array, null when it is missing."""
    return F.get(arr, i)


def parse_int(c: Column | str, type_name: str = "int", strip: bool = True) -> Column:
    """Whole-number text to an integer type, null when it does not parse or overflows."""
    s = strip_controls(c) if strip else col(c)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast(type_name))


def parse_double(c: Column | str, strip: bool = True) -> Column:
    """Decimal text to a double, null when it does not parse."""
    s = strip_controls(c) if strip else col(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in ``fmt`` to a date, null when it does not parse."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("date")


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``fmt`` to a timestamp in the session zone, null when it does not parse."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def empty_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def trim_upper(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends, then upper-case; null stays null."""
    return F.upper(strip_controls(c))


def replace_special_chars(c: Column | str, repl: str = " ") -> Column:
    """Replace each digit and each of ; / : * ? \" < > | & ' by ``repl`` (backslash stays)."""
    return F.regexp_replace(col(c), SPECIAL_CHARS_CLASS, repl)


def concat_fields(*cols: Column | str) -> Column:
    """Concatenation that is null when any part is null."""
    return F.concat(*[col(c) for c in cols])


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """The ``lat,lon`` text map tools expect; null when either part is null or empty."""
    lat, lon = col(lat), col(lon)
    return F.when((lat != "") & (lon != ""), F.concat(lat, F.lit(","), lon))


def contains_flag(c: Column | str, text: str) -> Column:
    """Case-sensitive substring test that gives false (not null) for a null value."""
    return F.coalesce(col(c).contains(text), F.lit(False))


def phone_prefix(c: Column | str, n: int = 5) -> Column:
    """Remove parentheses and hyphens and keep the first ``n`` characters."""
    return F.substring(F.regexp_replace(col(c), r"[()\-]", ""), 1, n)


def leading_ip(c: Column | str) -> Column:
    """The leading run of digits and dots when it is followed by a space, else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9.]+ "), F.regexp_extract(c, r"^([0-9.]+) ", 1))


def url_protocol(c: Column | str) -> Column:
    """'https' or 'http' from the first five characters in any case, else 'noprotocol'."""
    head = F.upper(F.substring(col(c), 1, 5))
    return (
        F.when(head == "HTTPS", F.lit("https"))
        .when(head == "HTTP:", F.lit("http"))
        .otherwise(F.lit("noprotocol"))
    )


def label_by_rule(cond: Column, when_true: str, otherwise: str) -> Column:
    """Searched CASE with one rule; a null condition takes the ``otherwise`` label."""
    return F.when(cond, F.lit(when_true)).otherwise(F.lit(otherwise))


def mask_positions(c: Column | str, start: int, end: int, mask: str = "*") -> Column:
    """Replace 0-based positions ``start`` up to ``end`` (exclusive) by ``mask``.

    The length is kept; a text shorter than ``end`` is masked up to its end.
    """
    c = col(c)
    n = F.least(F.length(c), F.lit(end)) - F.lit(start)
    n = F.greatest(n, F.lit(0))
    return F.overlay(c, F.repeat(F.lit(mask), n), F.lit(start + 1), n)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character of ``chars``."""
    return F.translate(col(c), chars, "")


def year_month(c: Column | str) -> tuple[Column, Column]:
    """Year and zero-padded month of a date, both as text."""
    return F.date_format(col(c), "yyyy"), F.date_format(col(c), "MM")


def audit_stamp(now: str | None = None) -> tuple[Column, Column]:
    """Load date and load timestamp: the given instant (UTC text) or the clock."""
    if now is None:
        return F.current_date(), F.current_timestamp()
    ts = F.lit(now).cast("timestamp")
    return ts.cast("date"), ts


def progressive_tax(amount: Column, brackets: list[tuple[float, float, float | None]]) -> Column:
    """Marginal tax: for each (rate, lower, upper) bracket, rate × the part of
    ``amount`` between lower and upper (no upper means no limit)."""
    total = None
    for rate, lower, upper in brackets:
        top = amount if upper is None else F.least(amount, F.lit(upper))
        part = F.greatest(top - F.lit(lower), F.lit(0))
        term = part * F.lit(rate)
        total = term if total is None else total + term
    return total
