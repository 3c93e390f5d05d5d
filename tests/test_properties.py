"""Property tests of the custom distributed operators against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finspark.operators.ordering import number_rows
from finspark.operators.windows import running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "a", "b"]),
              st.integers(min_value=0, max_value=6),
              st.integers(min_value=-10_000, max_value=10_000)),
    min_size=0, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, block=st.sampled_from([1, 2, 5, 1 << 20]),
       parts=st.integers(min_value=1, max_value=5))
def test_running_sum_equals_sequential_sum(spark, rows, block, parts):
    data = [(k, dt.date(2019, 1, 1) + dt.timedelta(days=d), i, D(v) / 100)
            for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, day date, id long, v decimal(19,4)").repartition(parts)
    got = {r.id: r.run for r in running_sum(df, ["k"], "day", "id", {"run": F.col("v")},
                                            block_ids=block).collect()}
    expected = {}
    for key in {r[0] for r in data}:
        acc = D(0)
        for r in sorted((r for r in data if r[0] == key), key=lambda r: (r[1], r[2])):
            acc += r[3]
            expected[r[2]] = acc
    assert got == expected


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(-50, 50)), max_size=80),
       parts=st.integers(min_value=1, max_value=6))
def test_positions_follow_the_sort(spark, values, parts):
    data = [(a, b, i) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(data, "a int, b int, id long").repartition(parts)
    got = sorted((r.position, r.id) for r in
                 number_rows(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]).collect())
    order = sorted(data, key=lambda r: (-r[0], r[1], r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(order)]
