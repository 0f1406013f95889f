"""Per-row expressions: tokenizing text lines, parsing items and deriving thresholds.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def tokens(line: Column) -> Column:
    """Split on commas and drop empty tokens, so ``1,,2`` gives ``['1', '2']``."""
    return F.array_remove(F.split(line, ",", -1), "")


def digits_only(token: Column) -> Column:
    """True when the token is one or more ASCII digits and nothing else."""
    return (F.length(token) > 0) & (F.length(F.translate(token, _DIGITS, "")) == 0)


def signed_integer_text(token: Column) -> Column:
    """True for a decimal integer with an optional sign, as Java's integer parser reads it."""
    signed = token.startswith("+") | token.startswith("-")
    unsigned = F.when(signed, token.substr(F.lit(2), F.length(token))).otherwise(token)
    return digits_only(unsigned)


def parse_integer_or_fail(token: Column, what: Column) -> Column:
    """The token as a 64-bit integer (leading zeros ignored); fails the job otherwise.

    ``what`` names the offending input in the error message, for example the file and line.
    """
    value = F.when(signed_integer_text(token), token.try_cast("bigint"))
    message = F.concat(F.lit("not a 64-bit integer: '"), token, F.lit("' in "), what)
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def canonical(items: Column) -> Column:
    """Distinct, non-null items in ascending order: the form every itemset is kept in."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def ceil_div(n: Column, d: int) -> Column:
    """``ceil(n / d)`` for a non-negative count, in integer arithmetic (no float rounding)."""
    return F.call_function("div", n.cast("bigint") + F.lit(d - 1), F.lit(d).cast("bigint"))


def relative_support(n: Column, divisor: int, at_least: int = 2) -> Column:
    """``max(at_least, ceil(n / divisor))``: a threshold relative to the basket count ``n``."""
    return F.greatest(F.lit(at_least).cast("bigint"), ceil_div(n, divisor))


def item_line(items: Column, *tail: Column) -> Column:
    """Items (then any trailing values) joined by commas, as in the saved text layouts."""
    parts = F.transform(items, lambda x: x.cast("string"))
    if tail:
        parts = F.concat(parts, F.array(*[t.cast("string") for t in tail]))
    return F.array_join(parts, ",")
