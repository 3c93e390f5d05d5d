"""String expressions: blanks, trimming, labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finspark.config import CREDIT_SIDE, DEBIT_SIDE, FLAT

# Leading or trailing white space, ASCII or ideographic (U+3000).
_EDGE_BLANKS = r"^[\s　]+|[\s　]+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing ASCII and ideographic white space."""
    return F.regexp_replace(_c(c), _EDGE_BLANKS, "")


def is_blank(c: Column | str) -> Column:
    """Null, empty, or only white space (never null itself)."""
    c = _c(c)
    return c.isNull() | (strip_blanks(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """A blank value becomes null; other values are kept as stored."""
    c = _c(c)
    return F.when(~is_blank(c), c)


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed value, with an empty result becoming null."""
    t = strip_blanks(c)
    return F.when(t != F.lit(""), t)


def voucher_number(sign: Column | str, number: Column | str, width: int = 4) -> Column:
    """``sign-0007``: the number zero-padded to at least ``width`` digits, never cut."""
    digits = _c(number).cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(
        F.lpad(digits, width, "0"))
    return F.concat(_c(sign), F.lit("-"), padded)


def balance_direction(balance: Column | str) -> Column:
    """贷 for a credit balance, 平 for zero, 借 for a debit balance."""
    b = _c(balance)
    return (F.when(b > 0, F.lit(CREDIT_SIDE)).when(b == 0, F.lit(FLAT))
            .when(b < 0, F.lit(DEBIT_SIDE)))


def delivery_label(terms_name: Column | str, d: Column | str) -> Column:
    """``<terms>的<MM>月送货``: terms name and two-digit delivery month."""
    return F.concat(_c(terms_name), F.lit("的"), F.date_format(_c(d), "MM"),
                    F.lit("月送货"))


def lease_term_label(months: Column | str) -> Column:
    """36 -> ``3年期``; 18 -> ``1年18期`` (the whole term is shown, not the remainder)."""
    m = _c(months)
    years = F.floor(m / F.lit(12)).cast("long").cast("string")
    rest = F.when(F.pmod(m, F.lit(12)) != 0, m.cast("string")).otherwise(F.lit(""))
    return F.concat(years, F.lit("年"), rest, F.lit("期"))


def like_literal(pattern: str) -> str:
    """SQL LIKE pattern in which only ``%`` is a wildcard and ``_`` / ``\\`` are literal."""
    return pattern.replace("\\", "\\\\").replace("_", "\\_")


def matches_anchored(c: Column | str, pattern: str) -> Column:
    """Whole-value match with ``%`` standing for any run of characters."""
    return _c(c).like(like_literal(pattern))


def matches_any_fragment(c: Column | str, pattern: str) -> Column:
    """True when the value contains any non-empty ``%``-separated piece of the pattern."""
    pieces = [p for p in pattern.split("%") if p]
    c = _c(c)
    if not pieces:
        return c.isNotNull() & F.lit(False)
    out = None
    for p in pieces:
        term = c.contains(p)
        out = term if out is None else (out | term)
    return out
