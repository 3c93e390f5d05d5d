"""Sorting, pages, first matches and exact positions.

Positions over a global order are computed without moving all rows into one task:
the sorted rows are materialised once (so every later step sees the same slices),
each sorted slice is counted, and a slice's offset is the count of the slices before
it.  Top-k style requests (a page, a first match) use ``orderBy().limit()``, which
Spark runs as a per-task top-k followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
#: Rows up to which a page is taken from the top rows of every task.
TOP_ROWS = 100_000


def sort_key(col: str | Column, descending: bool = False, collation: str | None = None,
             nulls_last: bool | None = None) -> Column:
    """One sort key with direction, optional collation and null placement.

    Without ``nulls_last`` Spark's defaults apply (nulls first ascending, last
    descending).  Strings compare by code point unless a collation such as
    ``UNICODE`` or ``UTF8_LCASE`` is named.
    """
    c = F.col(col) if isinstance(col, str) else col
    if collation:
        c = F.collate(c, collation)
    if descending:
        return c.desc_nulls_first() if nulls_last is False else c.desc_nulls_last()
    if nulls_last is None:
        return c.asc()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def order_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    Cuts the lineage and fixes the data, so two later uses see identical rows.
    """
    from finspark.sources.sinks import checkpoint_root
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    # Writing a checkpoint runs the plan a second time unless it is cached, so the rows
    # are kept for the duration of the write and released once they are on disk.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def number_rows(df: DataFrame, order: Sequence[Column | str],
                out: str = "position", kind: str = "int") -> DataFrame:
    """Attach positions 1..n in a global order without a single-task window.  ``kind`` is the
    type of the position; tables of over two billion rows need ``long``."""
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    fixed = materialize(ordered)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted slice: bounded by the number of partitions.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    res = fixed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (res.withColumn(out, (F.col("_offset") + local + 1).cast(kind))
            .drop("_rid", "_part", "_offset"))


def nested_groups(rows: DataFrame, levels: Sequence[str], measures: Mapping[str, Column], by: str,
                  totals: Mapping[int, tuple[str, str]], detail_kind: str, out: str = "position") -> DataFrame:
    """Nested groups with every level ordered by a measure, largest first.

    ``measures`` are sums over the rows of a group; ``by`` names the one that orders.  ``totals``
    gives the levels that have a total row: number of keys (0: everything) -> (its ``row_kind``,
    ``above`` or ``below`` its groups).  Ties go by key, ascending.  A row sorts by the totals of
    all groups around it, so each group stays together on every level.
    """
    depth = len(levels)
    sums = {depth: materialize(rows.groupBy(*levels).agg(*[m.alias(name) for name, m in measures.items()]))}
    for k in range(depth):
        one = sums[depth].groupBy(*levels[:k]).agg(
            F.count("*").alias("_groups"), *[F.sum(name).cast(sums[depth].schema[name].dataType).alias(name) for name in measures])
        sums[k] = one.where("_groups > 0").drop("_groups")
    found = None
    for k, kind, place in [*[(k, *t) for k, t in totals.items()], (depth, detail_kind, "")]:
        part = sums[k].withColumn(f"_by{k}", F.col(by))
        for outer in range(1, k):
            total = sums[outer].select(*[F.col(c).alias(f"_{c}") for c in levels[:outer]], F.col(by).alias(f"_by{outer}"))
            same = reduce(Column.__and__, [part[c].eqNullSafe(total[f"_{c}"]) for c in levels[:outer]])
            part = part.join(total, same).drop(*[f"_{c}" for c in levels[:outer]])
        places = {f"_place{i}": F.lit(1 if i <= k else 2 if i == k + 1 and place == "below" else 0) for i in range(1, depth + 1)}
        part = part.withColumns(places).withColumn("row_kind", F.lit(kind))
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    order = [key for i, level in enumerate(levels, 1) for key in (F.col(f"_place{i}"), F.col(f"_by{i}").desc(), F.col(level))]
    return number_rows(found, order, out, "long").select(out, "row_kind", *levels, *measures)


def page(df: DataFrame, order: Sequence[Column | str], offset: int, size: int,
         out: str | None = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of the order.

    Early pages are a top-k of every task and a small merge.  A page beyond ``TOP_ROWS`` is found
    by counting sorted slices (:func:`number_rows`), so no task gathers the rows before it.
    """
    if offset + size > TOP_ROWS:
        found = number_rows(df, order, "_position", "long").where(F.col("_position").between(offset + 1, offset + size)).orderBy("_position")
        return found.drop("_position") if out is None else found.withColumnRenamed("_position", out)
    top = df.orderBy(*order).offset(offset).limit(size)
    if out is None:
        return top
    # At most ``size`` rows remain, so numbering them in one task is bounded.
    return top.withColumn(out, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long"))


def find_first(df: DataFrame, predicate: Column | None, order: Sequence[Column | str]
               ) -> DataFrame:
    """The first matching row in the order, or no row."""
    d = df.filter(predicate) if predicate is not None else df
    return d.orderBy(*order).limit(1)
