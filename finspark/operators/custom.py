"""User-supplied measures and row maps."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def custom_measures(df: DataFrame, keys: Sequence[str],
                    measures: Mapping[str, Column | Callable[[Column, Column], Column] | object]
                    ) -> DataFrame:
    """Group measures that are constants, aggregates of the group's rows, or functions
    of the group aggregate and the whole-table total (such as a share of total).

    A callable measure receives ``(group_value, total_value)`` columns, where both are
    the sum of the column named by its ``source`` attribute.
    """
    aggs, derived, totals = [], {}, {}
    for name, m in measures.items():
        if isinstance(m, Column):
            aggs.append(m.alias(name))
        elif callable(m):
            src = getattr(m, "source")
            aggs.append(F.sum(src).alias(f"_g_{name}"))
            totals[name] = src
            derived[name] = m
        else:
            derived[name] = m
    g = df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()
    for name, m in derived.items():
        if callable(m):
            # Whole-table total as a scalar subquery: one value, no join.
            total = df.select(F.sum(totals[name])).scalar()
            g = g.withColumn(name, m(F.col(f"_g_{name}"), total))
        else:
            g = g.withColumn(name, F.lit(m))
    return g.drop(*[c for c in g.columns if c.startswith("_g_")])


def share_of_total(source: str) -> Callable[[Column, Column], Column]:
    """Measure: the group's sum over the whole-table sum, as a double; null when 0."""
    def share(group: Column, total: Column) -> Column:
        return F.when(total != 0, group.cast("double") / total.cast("double"))
    share.source = source
    return share


class GroupMeasure(ABC):
    """A caller's measure over all rows of a group, built from mergeable partial states.

    ``result`` declares its result columns.  A state should stay far smaller than the rows that
    it stands for; it never depends on their order.
    """
    result: str

    @abstractmethod
    def partial(self, rows: dict[str, list]) -> Any:
        """The state of some rows of one group, given as a list of values per column."""

    @abstractmethod
    def merge(self, states: list) -> Any:
        """One state for the rows of several states."""

    @abstractmethod
    def finish(self, state: Any) -> tuple:
        """The result columns' values."""


def measure_groups(df: DataFrame, keys: Sequence[str], measure: GroupMeasure, fan_in: int = 64) -> DataFrame:
    """One row per group with the caller's measure; null keys form groups.

    Tasks reduce their own rows to states, the states of ``fan_in`` tasks are merged, and then
    those of each group.  So however many rows a group holds, no task sees more than states.
    """
    columns = [c for c in df.columns if c not in keys]
    key_fields = T.StructType([df.schema[k] for k in keys])
    states = T.StructType([*key_fields.fields, T.StructField("_slot", T.IntegerType()), T.StructField("_state", T.BinaryType())])
    results = T.StructType([*key_fields.fields, *T._parse_datatype_string(measure.result).fields])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = TaskContext.get().partitionId() // fan_in
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(list(keys), use_threads=False).aggregate([(c, "list") for c in columns])
            lists = [groups[f"{c}_list"].to_pylist() for c in columns]
            found = [pickle.dumps(measure.partial(dict(zip(columns, rows)))) for rows in zip(*lists)]
            yield from groups.select(list(keys)).append_column("_slot", pa.array([slot] * len(found), pa.int32())).append_column(
                "_state", pa.array(found, pa.binary())).to_batches()

    def merged(batch: pa.RecordBatch) -> list:
        return [measure.merge([pickle.loads(x) for x in states]) for states in batch["_states"].to_pylist()]

    def join_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([pickle.dumps(state) for state in merged(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in keys], batch["_slot"], found], [*keys, "_slot", "_state"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [to_arrow_type(f.dataType) for f in results.fields[len(keys):]]
        for batch in batches:
            rows = [measure.finish(state) for state in merged(batch)]
            values = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in keys], *values], results.names)

    gathered = F.collect_list("_state").alias("_states")
    parts = df.mapInArrow(start, states).groupBy(*keys, "_slot").agg(gathered).mapInArrow(join_states, states)
    return parts.groupBy(*keys).agg(gathered).mapInArrow(finish, results)


class WeightedQuantiles(GroupMeasure):
    """Rows, total weight, and for each share the smallest value such that the values up to it
    carry at least that share of the weight.  Weights are above 0."""

    def __init__(self, value: str, weight: str, shares: Mapping[str, Fraction],
                 rows: str = "rows", total: str = "weight", weight_type: str = "decimal(19,4)") -> None:
        self.value, self.weight, self.shares = value, weight, dict(shares)
        self.result = ", ".join([f"{rows} long", f"{total} {weight_type}", *[f"{name} int" for name in shares]])

    def partial(self, rows: dict[str, list]) -> tuple[int, dict]:
        carried: dict = {}
        for value, weight in zip(rows[self.value], rows[self.weight]):
            carried[value] = carried.get(value, 0) + weight
        return len(rows[self.value]), carried

    def merge(self, states: list) -> tuple[int, dict]:
        carried: dict = {}
        for _, part in states:
            for value, weight in part.items():
                carried[value] = carried.get(value, 0) + weight
        return sum(count for count, _ in states), carried

    def finish(self, state: tuple[int, dict]) -> tuple:
        count, carried = state
        values = sorted(carried)
        reached = list(accumulate(carried[v] for v in values))
        found = [next(v for v, r in zip(values, reached) if r * share.denominator >= reached[-1] * share.numerator)
                 for share in self.shares.values()]
        return count, reached[-1], *found


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Run caller code on every row, in parallel Arrow batches on the executors.

    ``fn`` receives a pandas frame (a batch of rows) and returns a frame matching
    ``schema``; it may add, drop or filter rows.
    """
    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(batches, schema)
