"""Aggregations and reshaping: sums, balances, crosstabs, margins, rollups, footers.

Aggregations run as partial (map-side) plus final aggregates, so a hot key never
gathers its detail rows in one task.  Report reshaping (densifying, margins, pivots)
runs on the aggregated cells, which are small, never on detail rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.dates import epoch_ms_to_date
from finspark.schemas import MONEY


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum cast back to ``decimal(19,4)``."""
    return F.sum(_c(c)).cast(MONEY)


def sum_by(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str],
           count_as: str | None = "lines") -> DataFrame:
    """Exact sums of money measures (and a row count) per key."""
    aggs = [money_sum(m).alias(m) for m in measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def opening_balance(df: DataFrame, keys: Sequence[str], before: dt.date,
                    date_col: str = "bill_date", plus: str = "credit",
                    minus: str | None = "debit", distinct_amounts: bool = False,
                    out: str = "opening") -> DataFrame:
    """Balance of all rows dated before ``before``: ``plus - minus`` per key.

    Every posting counts; ``distinct_amounts=True`` first merges postings that are
    equal in key and amounts (the legacy behaviour).
    """
    rows = df.filter(F.col(date_col) < F.lit(before))
    cols = [*keys, plus] + ([minus] if minus else [])
    rows = rows.select(*cols)
    if distinct_amounts:
        rows = rows.distinct()
    amount = _c(plus) - (_c(minus) if minus else F.lit(0))
    return rows.groupBy(*keys).agg(F.sum(amount).cast(MONEY).alias(out),
                                   F.count(F.lit(1)).alias("lines"))


def stack_sections(sections: Sequence[tuple[str, DataFrame]], kind_col: str = "row_kind",
                   section_col: str | None = None) -> DataFrame:
    """Stack report sections (opening, detail, subtotal ...) into one frame.

    Each section is labelled in ``kind_col`` (and numbered in ``section_col`` when
    given); columns a section lacks are null.
    """
    out = None
    for i, (kind, df) in enumerate(sections):
        part = df.withColumn(kind_col, F.lit(kind))
        if section_col:
            part = part.withColumn(section_col, F.lit(i))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows repeated over every selected column (nulls compare equal)."""
    return (df.select(*columns) if columns else df).distinct()


def facet_values(tables: Sequence[tuple[DataFrame, Column | None]], column: str) -> DataFrame:
    """Distinct non-null values of a column across tables, each under its own predicate."""
    parts = []
    for df, pred in tables:
        d = df.filter(pred) if pred is not None else df
        parts.append(d.select(column).filter(F.col(column).isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def conditional_totals(df: DataFrame, keys: Sequence[str],
                       measures: Mapping[str, tuple[str, Column | str | None, Column | None]]
                       ) -> DataFrame:
    """Sums or counts under optional predicates; 0 when nothing matches.

    ``measures`` maps output name to ``(kind, value, predicate)`` where kind is
    ``sum`` or ``count``.
    """
    aggs = []
    for name, (kind, value, pred) in measures.items():
        hit = F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))
        if kind == "sum":
            v = _c(value)
            aggs.append(F.coalesce(F.sum(F.when(hit, v)),
                                   F.lit(0)).cast(MONEY).alias(name))
        elif kind == "count":
            aggs.append(F.count_if(hit).alias(name))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    return df.groupBy(*keys).agg(*aggs)


def year_activity(instalments: DataFrame, keys: Sequence[str], as_of: dt.date,
                  count_other: bool = False) -> DataFrame:
    """Per key: invoices dated in ``as_of``'s year, distinct months invoiced in it and
    the total invoiced.  ``count_other=True`` also counts one extra "month" when some
    instalment was not invoiced this year (the legacy count)."""
    d = epoch_ms_to_date("invoiced_ms")
    this_year = F.coalesce(F.year(d) == F.lit(as_of.year), F.lit(False))
    month = F.when(this_year, F.month(d))
    if count_other:
        month = F.when(this_year, F.month(d)).otherwise(F.lit(0))
    return instalments.groupBy(*keys).agg(
        F.count_if(this_year).alias("year_invoices"),
        F.count_distinct(month).alias("year_months"),
        F.sum("invoiced").cast(MONEY).alias("total_invoiced"))


def device_cost(stock_txns: DataFrame) -> DataFrame:
    """Average stock cost and the greatest of two reference numbers per model and serial."""
    return stock_txns.groupBy("model", "serial").agg(
        F.round(F.sum("cost") / F.count("cost"), 6).cast(T.DecimalType(18, 6)).alias("avg_cost"),
        F.max("mo_number").alias("mo_number"),
        F.max("ns_number").alias("ns_number"))


def crosstab(df: DataFrame, rows: Sequence[str], column: str, values: Sequence[Any],
             measure: Column, names: Sequence[str] | None = None,
             fill: Any = 0) -> DataFrame:
    """One output column per value of ``column`` (explicit values, no data-driven
    width), zero-filled."""
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    names = list(names) if names else [str(v) for v in values]
    src = wide.columns[len(rows):]
    dtype = wide.schema[src[0]].dataType if src else MONEY
    return wide.select(*rows, *[
        F.coalesce(F.col(f"`{s}`"), F.lit(fill).cast(dtype)).alias(n)
        for s, n in zip(src, names)])


def grouping_id_of(all_cols: Sequence[str], kept: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` of a grouping set (bit set = column aggregated away)."""
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in kept)


def grouping_sets(df: DataFrame, sets: Mapping[str, Sequence[str]], all_cols: Sequence[str],
                  aggs: Sequence[Column], kind_col: str = "row_kind") -> DataFrame:
    """Aggregate over named grouping sets; ``kind_col`` names the set of each row.

    Total rows are identified by ``grouping_id``, never by null keys, so a null key
    value stays an ordinary group.
    """
    set_lists = [[F.col(c) for c in s] for s in sets.values()]
    g = df.groupingSets(set_lists, *all_cols).agg(*aggs, F.grouping_id().alias("_gid"))
    kind = None
    for name, cols in sets.items():
        gid = grouping_id_of(all_cols, cols)
        kind = (F.when(F.col("_gid") == gid, F.lit(name)) if kind is None
                else kind.when(F.col("_gid") == gid, F.lit(name)))
    return g.withColumn(kind_col, kind).drop("_gid")


def with_margins(cells: DataFrame, rows: Sequence[str], column: str, measure: str,
                 kinds: Mapping[str, str] | None = None,
                 row_attrs: Sequence[str] = (), col_attrs: Sequence[str] = ()) -> DataFrame:
    """Cells plus row totals, column totals and a grand total.

    ``rows``/``column`` are keys; ``row_attrs``/``col_attrs`` are attributes carried
    along with them (functionally dependent).  Output kinds default to ``cell``,
    ``row_total``, ``column_total``, ``grand_total``.
    """
    kinds = {"cell": "cell", "row_total": "row_total", "column_total": "column_total",
             "grand_total": "grand_total", **(kinds or {})}
    row_cols = [*rows, *row_attrs]
    col_cols = [column, *col_attrs]
    all_cols = [*row_cols, *col_cols]
    sets = {kinds["cell"]: all_cols, kinds["row_total"]: row_cols,
            kinds["column_total"]: col_cols, kinds["grand_total"]: []}
    return grouping_sets(cells, sets, all_cols,
                         [F.sum(measure).cast(cells.schema[measure].dataType).alias(measure)])


def rollup_table(df: DataFrame, levels: Sequence[str], measures: Mapping[str, Column],
                 totals_on_top: bool = True, kind_names: Sequence[str] | None = None,
                 null_last: bool = True) -> DataFrame:
    """Nested groups with measures at every level and one total per level.

    Adds ``row_kind`` (``grand_total``, then ``<level>_total`` per level, the leaf
    level's name for leaves) and ``_order`` columns that sort each total above
    (``totals_on_top``) or below its groups.
    """
    n = len(levels)
    names = list(kind_names) if kind_names else (
        ["grand_total"] + [f"{lv}_total" for lv in levels[:-1]] + [levels[-1]])
    sets = {names[i]: list(levels[:i]) for i in range(n + 1)}
    out = grouping_sets(df, sets, list(levels),
                        [m.alias(k) for k, m in measures.items()])
    order_cols = []
    for i, lv in enumerate(levels):
        is_total_here = F.col(lv).isNull() & F.col("row_kind").isin(*names[:i + 1])
        # Totals first (top) or last (bottom) within their parent group.
        flag = F.when(is_total_here, F.lit(0 if totals_on_top else 2)).otherwise(F.lit(1))
        null_key = F.when(F.col(lv).isNull(), F.lit(1 if null_last else 0)).otherwise(
            F.lit(0 if null_last else 1))
        order_cols += [flag.alias(f"_t{i}"), null_key.alias(f"_n{i}"),
                       F.col(lv).alias(f"_v{i}")]
    return out.select("*", F.struct(*order_cols).alias("_order"))


def with_footer(df: DataFrame, measures: Sequence[str], places: int | None = None,
                kind_col: str = "row_kind", detail: str = "detail",
                footer: str = "footer", zero_when_empty: bool = True) -> DataFrame:
    """Detail rows followed by one footer row summing ``measures`` (nulls skipped).

    The footer is a global aggregate, so it exists even when there are no details.
    """
    def total(m: str) -> Column:
        dtype = df.schema[m].dataType
        s = F.sum(m)
        if zero_when_empty:
            s = F.coalesce(s, F.lit(0))
        if places is not None:
            s = F.round(s, places)
        return s.cast(dtype).alias(m)

    foot = df.agg(*[total(m) for m in measures]).withColumn(kind_col, F.lit(footer))
    body = df.withColumn(kind_col, F.lit(detail))
    return body.unionByName(foot, allowMissingColumns=True)


def distinct_labels(df: DataFrame, keys: Sequence[str], label: str,
                    order: Sequence[str], sep: str = "+", out: str = "labels") -> DataFrame:
    """Distinct labels per key in first-seen order (by ``order``), joined by ``sep``.

    Labels are reduced to one row each (with their first position) before being
    gathered, so the gathered list is bounded by the number of distinct labels.
    """
    firsts = df.groupBy(*keys, label).agg(
        F.min(F.struct(*[F.col(o) for o in order])).alias("_first"))
    return firsts.groupBy(*keys).agg(
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col(label)))),
            lambda s: s[label]), sep).alias(out))


def instalment_long(instalments: DataFrame, keys: Sequence[str],
                    periods: int = 36) -> DataFrame:
    """Per key and period 1..``periods``: latest pay date and largest amount received
    among paid rows, latest invoice date and largest invoiced amount among rows with
    both an invoice date and amount.

    Each is an independent maximum, so values may come from different rows of a
    re-issued period.
    """
    paid = F.col("state") == F.lit(1)
    paid_date = epoch_ms_to_date("paid_ms")
    inv_date = epoch_ms_to_date("invoiced_ms")
    invoiced_ok = F.col("invoiced").isNotNull() & inv_date.isNotNull()
    rows = instalments.filter((F.col("period") >= 1) & (F.col("period") <= periods))
    return rows.groupBy(*keys, "period").agg(
        F.max(F.when(paid, paid_date)).alias("paid_date"),
        F.max(F.when(invoiced_ok, inv_date)).alias("invoice_date"),
        F.max(F.when(invoiced_ok, F.col("invoiced"))).alias("invoiced"),
        F.max(F.when(paid, F.col("received"))).alias("received"))


INSTALMENT_MEASURES = ("paid_date", "invoice_date", "invoiced", "received")


def instalment_wide(schedule: DataFrame, keys: Sequence[str], periods: int = 36) -> DataFrame:
    """Widen the long schedule to ``periods x 4`` columns (``paid_date_01`` ...).

    The pivot values are fixed (1..periods), so the width never depends on the data;
    Spark aggregates per key and period first and spreads the values afterwards.
    """
    values = list(range(1, periods + 1))
    wide = schedule.groupBy(*keys).pivot("period", values).agg(
        *[F.max(m).alias(m) for m in INSTALMENT_MEASURES])
    return wide.select(*keys, *[F.col(f"`{p}_{m}`").alias(f"{m}_{p:02d}")
                                for p in values for m in INSTALMENT_MEASURES])
