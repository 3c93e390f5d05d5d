"""Projections, filters and predicates.

Predicates follow SQL null semantics: a comparison with null never keeps a row unless
an operator says otherwise (negated membership keeps null, as "in no list").
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.dates import month_range
from finspark.functions.text import matches_anchored, matches_any_fragment

Field = Union[str, Column]


def _c(c: Field) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, fields: Sequence[Any] | str = "*",
            labels: Sequence[Mapping[str, str]] = ()) -> DataFrame:
    """Select fields: ``"*"``, names, ``"a as b"``, nested lists or ``{expr: alias}``.

    Display aliases come from merged label dictionaries (later ones win) and apply to
    plain names without an explicit alias.
    """
    merged: dict[str, str] = {}
    for d in labels:
        merged.update(d)

    def expand(item: Any) -> list[Column]:
        if isinstance(item, Column):
            return [item]
        if isinstance(item, Mapping):
            return [F.expr(k).alias(v) for k, v in item.items()]
        if isinstance(item, (list, tuple)):
            return [c for sub in item for c in expand(sub)]
        text = str(item).strip()
        if text == "*":
            return [F.col(c).alias(merged.get(c, c)) for c in df.columns]
        lowered = text.lower()
        if " as " in lowered:
            idx = lowered.rindex(" as ")
            return [F.expr(text[:idx]).alias(text[idx + 4:].strip())]
        return [F.col(text).alias(merged.get(text, text))]

    return df.select(*expand(fields if not isinstance(fields, str) else [fields]))


def conform(df: DataFrame, columns: Sequence[tuple[str, str, T.DataType]]) -> DataFrame:
    """Fixed column list ``(output, source, type)``: order fixed, absent sources added as
    typed nulls, every other column dropped, names changed."""
    present = set(df.columns)
    return df.select(*[
        (F.col(src).cast(dtype) if src in present else F.lit(None).cast(dtype)).alias(out)
        for out, src, dtype in columns])


def in_period(df: DataFrame, col: Field, start: str | dt.date | None = None,
              end: str | dt.date | None = None, *, as_of: dt.date | None = None,
              whole_months: bool = True) -> DataFrame:
    """Rows in whole months ``[first day of start, first day after end)``.

    Without ``start`` and ``end`` the period is the month before ``as_of`` (today when
    not given); with ``end`` alone it is a cutoff (everything before the first day after
    ``end``).  With ``whole_months=False`` the bounds are an inclusive day range.  The
    raw column is compared so the predicate reaches the Parquet scan.
    """
    c = _c(col)
    if start is None and end is None:
        today = as_of or dt.date.today()
        end = start = (today.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    if whole_months:
        lo, hi = month_range(start or end, end)
        cond = c < F.lit(hi)
        if start is not None:
            cond = (c >= F.lit(lo)) & cond
        return df.filter(cond)
    cond = c <= F.lit(end)
    if start is not None:
        cond = (c >= F.lit(start)) & cond
    return df.filter(cond)


_COMPARATORS = {
    "=": lambda a, b: a == b, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b, "<<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b, ">>": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def compare(field: Field, op: str, value: Any) -> Column:
    """One comparison; unknown operators are rejected."""
    if op not in _COMPARATORS:
        raise ValueError(f"unknown comparison operator {op!r}")
    v = value if isinstance(value, Column) else F.lit(value)
    return _COMPARATORS[op](_c(field), v)


def where(df: DataFrame, field: Field | Mapping[str, Any], op: str = "=",
          value: Any = None) -> DataFrame:
    """Equality, inequality or order comparison; a mapping means all-equal."""
    if isinstance(field, Mapping):
        preds = [compare(k, "=", v) for k, v in field.items()]
        return df.filter(reduce(lambda a, b: a & b, preds, F.lit(True)))
    return df.filter(compare(field, op, value))


def chain_predicate(conditions: Sequence[Any]) -> Column:
    """Fold an AND/OR chain strictly left to right, without precedence.

    ``conditions`` is ``[c0, ("or", c1), ("and", c2), ...]`` where each ``c`` is a
    ``Column``, a ``(field, op, value)`` triple or a nested chain (a list).  Null
    comparisons count as false; an empty chain is true.
    """
    def term(c: Any) -> Column:
        if isinstance(c, Column):
            return F.coalesce(c, F.lit(False))
        if isinstance(c, list):
            return chain_predicate(c)
        if isinstance(c, tuple) and len(c) == 3:
            return F.coalesce(compare(*c), F.lit(False))
        raise TypeError(f"not a condition: {c!r}")

    if not conditions:
        return F.lit(True)
    acc = term(conditions[0])
    for item in conditions[1:]:
        conn, cond = item
        conn = conn.lower()
        if conn == "and":
            acc = acc & term(cond)
        elif conn == "or":
            acc = acc | term(cond)
        else:
            raise ValueError(f"unknown connector {conn!r}")
    return acc


def where_chain(df: DataFrame, conditions: Sequence[Any]) -> DataFrame:
    return df.filter(chain_predicate(conditions))


def membership(field: Field, values: Iterable[Any], negate: bool = False) -> Column:
    """Membership (or its negation); an empty list is true for every row; null is in no list."""
    values = list(values)
    if not values:
        return F.lit(True)
    inside = F.coalesce(_c(field).isin(*values), F.lit(False))
    return ~inside if negate else inside


def where_in(df: DataFrame, field: Field, values: Iterable[Any],
             negate: bool = False) -> DataFrame:
    return df.filter(membership(field, values, negate))


def between_exclusive(field: Field, a: Any, b: Any) -> Column:
    """Strictly between two bounds given in either order."""
    lo, hi = (a, b) if a <= b else (b, a)
    c = _c(field)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def where_between(df: DataFrame, field: Field, a: Any, b: Any) -> DataFrame:
    return df.filter(between_exclusive(field, a, b))


def where_like(df: DataFrame, field: Field, pattern: str, mode: str = "anchored") -> DataFrame:
    """``anchored``: whole value with ``%`` wildcards; ``fragments``: any piece occurs."""
    pred = matches_anchored(field, pattern) if mode == "anchored" else \
        matches_any_fragment(field, pattern)
    return df.filter(pred)


def keyword_predicate(keyword: str | None, columns: Sequence[Field],
                      equals: Mapping[str, Any] | None = None) -> Column:
    """Keyword as a substring of any column (null columns never match), plus equality
    filters applied only when a value is given."""
    pred = F.lit(True)
    if keyword:
        hits = [F.coalesce(_c(c).contains(keyword), F.lit(False)) for c in columns]
        pred = reduce(lambda a, b: a | b, hits)
    for name, value in (equals or {}).items():
        if value is not None and value != "":
            pred = pred & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return pred


def search(df: DataFrame, keyword: str | None, columns: Sequence[Field],
           equals: Mapping[str, Any] | None = None) -> DataFrame:
    return df.filter(keyword_predicate(keyword, columns, equals))


def any_date_contains(date_cols: Sequence[Field], text: str, fmt: str = "yyyy-MM-dd") -> Column:
    """True when any of the date columns, written as ``fmt``, contains ``text``
    (for example the 36 pay and invoice dates of a lease row); nulls never match."""
    dates = F.array(*[F.date_format(_c(c), fmt) for c in date_cols])
    return F.exists(dates, lambda d: F.coalesce(d.contains(text), F.lit(False)))


def select_accounts(accounts: DataFrame, years: Iterable[int], flag: str | None = "by_dept",
                    classes: Iterable[str] | None = None) -> DataFrame:
    """Accounts of the given years tracked by ``flag`` (``by_dept``/``by_person``),
    optionally restricted to account classes."""
    out = accounts.filter(F.col("year").isin(*list(years)))
    if flag:
        out = out.filter(F.col(flag))
    if classes is not None:
        out = out.filter(F.col("account_class").isin(*list(classes)))
    return out


def fill_missing(df: DataFrame, defaults: Mapping[str, Any],
                 blank_to_null: Sequence[str] = ()) -> DataFrame:
    """Missing values take defaults; blank codes count as missing (become null)."""
    from finspark.functions.text import blank_to_null as _b2n
    cols = {}
    for name, value in defaults.items():
        dtype = df.schema[name].dataType
        cols[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    for name in blank_to_null:
        cols[name] = _b2n(name)
    return df.withColumns(cols)


def cross_filter(tables: Mapping[str, DataFrame],
                 selections: Mapping[str, Sequence[Any]]) -> dict[str, DataFrame]:
    """Apply shared selections to every table that has the column.

    OR within a column (membership), AND across columns; nulls match nothing; an
    empty selection is ignored; tables without any selected column pass through.
    """
    out = {}
    for name, df in tables.items():
        pred = F.lit(True)
        for col, values in selections.items():
            values = list(values)
            if col in df.columns and values:
                pred = pred & F.coalesce(F.col(col).isin(*values), F.lit(False))
        out[name] = df.filter(pred)
    return out


def update_where(df: DataFrame, predicate: Column | None,
                 values: Mapping[str, Any]) -> tuple[DataFrame, Column]:
    """Set or add columns on matching rows (all rows when no predicate).

    Returns the new frame and an aggregate ``Column`` counting the matched rows, to be
    evaluated with ``df.agg(...)`` when the count is wanted.
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    cols = {}
    for name, value in values.items():
        v = value if isinstance(value, Column) else F.lit(value)
        if name in df.columns:
            cols[name] = F.when(hit, v).otherwise(F.col(name))
        else:
            cols[name] = F.when(hit, v)
    return df.withColumns(cols), F.count_if(hit)


def delete_where(df: DataFrame, predicate: Column | None) -> tuple[DataFrame, Column]:
    """Remove rows where the predicate is true (all rows when none); null keeps the row.

    Returns the kept rows and an aggregate ``Column`` counting removed rows.
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    return df.filter(~hit), F.count_if(hit)
