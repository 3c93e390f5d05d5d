"""Window-style operators: running balances, latest values, group ordering.

A running balance over one key would put every row of that key in one task; with one
vendor holding a large share of all postings that task becomes the bottleneck.  The
running sum here is a two-level prefix sum over bounded slices instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: Sequence[str], order_date: str, order_id: str,
                values: Mapping[str, Column | str], block_ids: int = 1 << 20) -> DataFrame:
    """Cumulative sums per key in ``(order_date, order_id)`` order, current row included.

    ``values`` maps each output column to the measure it accumulates.  ``order_id``
    must be a unique integer.  Rows are cut into slices of one key, one date and one
    block of ``block_ids`` consecutive ids, so no slice holds more than ``block_ids``
    rows however skewed the key is.  Stage 1 sums within each slice (a window
    partitioned by the slice); stage 2 computes each slice's offset from the slice
    totals, a table far smaller than the input; stage 3 adds the two.  Every step is
    deterministic, so a recomputed task yields the same rows.
    """
    names = list(values)
    d = df
    for i, name in enumerate(names):
        v = values[name]
        d = d.withColumn(f"_v{i}", F.col(v) if isinstance(v, str) else v)
    d = d.withColumn("_blk", F.floor(F.col(order_id) / F.lit(block_ids)).cast("long"))
    slice_cols = [*keys, order_date, "_blk"]
    w_local = (Window.partitionBy(*slice_cols).orderBy(F.col(order_id))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = d.withColumns({f"_l{i}": F.sum(f"_v{i}").over(w_local)
                           for i in range(len(names))})
    totals = d.groupBy(*slice_cols).agg(*[F.sum(f"_v{i}").alias(f"_t{i}")
                                          for i in range(len(names))])
    w_prev = (Window.partitionBy(*keys).orderBy(F.col(order_date), F.col("_blk"))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*slice_cols, *[
        F.coalesce(F.sum(f"_t{i}").over(w_prev),
                   F.lit(0).cast(totals.schema[f"_t{i}"].dataType)).alias(f"_o{i}")
        for i in range(len(names))])
    joined = local.join(offsets, slice_cols, "inner")
    out = joined.withColumns({
        name: (F.col(f"_l{i}") + F.col(f"_o{i}")).cast(local.schema[f"_l{i}"].dataType)
        for i, name in enumerate(names)})
    helper = ["_blk"] + [f"_{p}{i}" for p in "vlo" for i in range(len(names))]
    return out.drop(*helper)


def latest_value(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], prefix: str = "latest_") -> DataFrame:
    """Per key, the values of the newest row by ``order`` (last column breaks ties).

    ``max_by`` aggregates partially on each task, so a hot key is reduced before the
    shuffle.
    """
    ordering = F.struct(*[F.col(o) for o in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering)
    g = df.groupBy(*keys).agg(picked.alias("_latest"))
    return g.select(*keys, *[F.col(f"_latest.{c}").alias(prefix + c) for c in columns])


def apply_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], prefix: str = "latest_") -> DataFrame:
    """Attach to every row the key's newest values (the newest row's terms apply to all)."""
    return df.join(latest_value(df, keys, order, columns, prefix), list(keys), "left")


def group_total(df: DataFrame, keys: Sequence[str], measure: Column, out: str) -> DataFrame:
    """Attach an aggregate of each group to its rows (for ordering groups by it).

    Use on aggregated rows; over detail rows prefer a join with a ``groupBy`` result.
    """
    return df.withColumn(out, measure.over(Window.partitionBy(*keys)))
