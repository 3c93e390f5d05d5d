"""Custom operators against brute-force versions, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from finspark.operators.aggregates import distinct_labels, rollup_table
from finspark.operators.ordering import number_rows, page
from finspark.operators.windows import running_sum


def _ledger_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vendor = "HOT" if rng.random() < 0.4 else f"V{rng.randint(1, 6)}"
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        rows.append((vendor, day, i * 3 + rng.randint(0, 2), D(rng.randint(-500, 500)) / 100))
    return rows


def test_running_sum_matches_brute_force_across_slices(spark):
    rows = _ledger_rows()
    df = spark.createDataFrame(rows, "vendor string, day date, vid long, amount decimal(19,4)")
    # Tiny id blocks force many slices per vendor and day.
    got = running_sum(df.repartition(5), ["vendor"], "day", "vid",
                      {"balance": F.col("amount"), "n": F.lit(1)}, block_ids=4).collect()
    expected = {}
    for vendor in {r[0] for r in rows}:
        acc, count = D(0), 0
        for r in sorted((r for r in rows if r[0] == vendor), key=lambda r: (r[1], r[2])):
            acc += r[3]
            count += 1
            expected[r[2]] = (acc, count)
    assert {r.vid: (r.balance, r.n) for r in got} == expected


def test_number_rows_is_a_dense_global_order(spark):
    rows = [(f"name{i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, code long").repartition(7)
    got = number_rows(df, [F.col("name").asc(), F.col("code").desc()]).collect()
    expected = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert sorted((r.position, r.name, r.code) for r in got) == [
        (i + 1, n, c) for i, (n, c) in enumerate(expected)]


def test_page_skips_then_takes(spark):
    df = spark.createDataFrame([(i,) for i in range(30)], "v long").repartition(4)
    got = page(df, [F.col("v").desc()], 10, 5).collect()
    assert [(r.position, r.v) for r in got] == [(11, 19), (12, 18), (13, 17), (14, 16), (15, 15)]
    short = page(df, [F.col("v").asc()], 28, 5).collect()
    assert [(r.position, r.v) for r in short] == [(29, 28), (30, 29)]


def test_distinct_labels_first_seen_order(spark):
    df = spark.createDataFrame(
        [("V", "b", dt.date(2019, 1, 3), 1), ("V", "a", dt.date(2019, 1, 1), 9),
         ("V", "b", dt.date(2019, 1, 1), 2), ("V", "c", dt.date(2019, 1, 1), 9),
         ("W", "z", dt.date(2019, 1, 1), 1)],
        "vendor string, label string, day date, line long")
    got = {r.vendor: r.labels for r in
           distinct_labels(df, ["vendor"], "label", ["day", "line"]).collect()}
    assert got == {"V": "b+a+c", "W": "z"}


def test_rollup_totals_above_groups_null_last(spark):
    df = spark.createDataFrame(
        [("国外", "B", 1), ("国内", None, 2), ("国内", "A", 3), ("国内", "A", 4)],
        "region string, cls string, v long")
    out = rollup_table(df, ["region", "cls"], {"v": F.sum("v")},
                       kind_names=["grand_total", "region_total", "class"])
    got = [(r.row_kind, r.region, r.cls, r.v) for r in out.orderBy("_order").collect()]
    assert got == [("grand_total", None, None, 10), ("region_total", "国内", None, 9),
                   ("class", "国内", "A", 7), ("class", "国内", None, 2),
                   ("region_total", "国外", None, 1), ("class", "国外", "B", 1)]


def test_late_pages_match_early_ones(spark, monkeypatch):
    df = spark.range(1000).repartition(7).withColumn("v", F.col("id") * 7 % 1000)
    order = [F.col("v").desc()]
    early = [tuple(r) for r in page(df, order, 640, 30).collect()]
    monkeypatch.setattr("finspark.operators.ordering.TOP_ROWS", 100)
    assert [tuple(r) for r in page(df, order, 640, 30).collect()] == early
    assert [r.v for r in page(df, order, 990, 30, None).collect()] == list(range(9, -1, -1))
