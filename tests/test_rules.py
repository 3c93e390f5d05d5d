"""Worked cases of the business rules on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from finspark.functions.dates import due_date_monthly, due_date_next_run, epoch_ms_to_date, \
    shift_months
from finspark.functions.money import accrual_amount
from finspark.functions.terms import credit_days, payment_bucket
from finspark.functions.text import lease_term_label, voucher_number
from finspark.operators.filters import between_exclusive, chain_predicate, membership
from finspark.operators.joins import classify_items, leaf_accounts, with_parent_account
from finspark.functions.text import matches_anchored, matches_any_fragment

d = dt.date


def one_col(spark, rows, ddl, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_monthly_due_dates(spark):
    rows = [(d(2018, 6, 20), t) for t in ("预付货款", "月结15天", "月结30天", "月结45天", "月结60天")]
    got = one_col(spark, rows, "day date, terms string",
                  due_date_monthly("day", credit_days("terms"), d(2018, 6, 15), d(2018, 7, 5)))
    assert got == [d(2018, 7, 15), d(2018, 7, 15), d(2018, 8, 15), d(2018, 8, 15), d(2018, 9, 15)]
    overdue = one_col(spark, [(d(2018, 1, 10), "月结30天"), (None, "月结30天")],
                      "day date, terms string",
                      due_date_monthly("day", credit_days("terms"), d(2018, 6, 15), d(2018, 7, 5)))
    assert overdue == [d(2018, 6, 15), d(2018, 8, 15)]


def test_next_pay_run(spark):
    rows = [(d(2018, 6, 15), "现金"), (d(2018, 6, 16), "现金"), (d(2018, 12, 20), "月结30天"),
            (None, "现金"), (d(2018, 6, 1), "unknown terms")]
    got = one_col(spark, rows, "day date, terms string",
                  due_date_next_run("day", credit_days("terms")))
    assert got == [d(2018, 6, 15), d(2018, 7, 15), d(2019, 2, 15), None, d(2018, 6, 15)]


def test_shift_months_plain_and_sticky(spark):
    rows = [(d(2018, 2, 28), 1), (d(2018, 1, 31), 1), (None, 3)]
    plain = one_col(spark, rows, "day date, n int", shift_months("day", F.col("n")))
    sticky = one_col(spark, rows, "day date, n int", shift_months("day", F.col("n"), True))
    assert plain == [d(2018, 3, 28), d(2018, 2, 28), None]
    assert sticky == [d(2018, 3, 31), d(2018, 2, 28), None]


def test_epoch_local_dates_ignore_session_zone(spark):
    rows = [(None,), (0,), (100000,), (1527782400000,), (1527782400000 - 8 * 3600 * 1000 - 1,)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(one_col(spark, rows, "ms long", epoch_ms_to_date("ms")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == [None, None, None, d(2018, 6, 1), d(2018, 5, 31)]
    assert results[0] == results[1] == results[2]


def test_voucher_number_never_cut(spark):
    got = one_col(spark, [("记", 7), ("记", 12345), ("付", 0)], "sign string, n int",
                  voucher_number("sign", "n"))
    assert got == ["记-0007", "记-12345", "付-0000"]


def test_lease_term_label(spark):
    got = one_col(spark, [(36,), (18,), (6,), (12,)], "m int", lease_term_label("m"))
    assert got == ["3年期", "1年18期", "0年6期", "1年期"]


def test_accrual_amount(spark):
    rows = [("WO1", D("100"), D("16.9"), None), ("WO1", D("100"), None, D("5")),
            ("PO1", None, None, None), (None, D("3"), D("10"), D("7.5")),
            ("WO2", None, D("16.9"), D("9")), ("XWOX", D("-100"), D("-16.9"), None)]
    got = one_col(spark, rows,
                  "o string, fee decimal(19,4), rate decimal(18,6), gross decimal(19,4)",
                  accrual_amount("o", "fee", "rate", "gross"))
    assert got == [D("116"), D("100"), D("0"), D("7.5"), D("0"), D("-84")]


def test_payment_bucket_exact_names(spark):
    rows = [("货到付款",), ("到付",), ("现金(委外)",), ("预付货款（委外）",), ("",), (None,)]
    got = one_col(spark, rows, "t string", payment_bucket("t"))
    assert got == ["on_delivery", "on_delivery", "prepaid", "scheduled", "scheduled", "scheduled"]


def test_chain_without_precedence(spark):
    df = spark.createDataFrame([(1,)], "x int")
    chain = [F.lit(True), ("or", F.lit(False)), ("and", F.lit(False))]
    assert df.select(chain_predicate(chain)).first()[0] is False
    assert df.select(chain_predicate([])).first()[0] is True
    null_cmp = [F.lit(None).cast("boolean"), ("or", F.lit(True))]
    assert df.select(chain_predicate(null_cmp)).first()[0] is True


def test_between_is_exclusive_in_either_order(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "v int")
    assert [r.v for r in df.filter(between_exclusive("v", 3, 1)).collect()] == [2]
    assert [r.v for r in df.filter(between_exclusive("v", 1, 3)).collect()] == [2]


def test_membership_empty_list_and_nulls(spark):
    df = spark.createDataFrame([("K",), ("K ",), (None,), ("A",)], "c string")
    assert df.filter(membership("c", [], negate=True)).count() == 4
    assert df.filter(membership("c", [], negate=False)).count() == 4
    kept = [r.c for r in df.filter(membership("c", ["K", "A"], negate=True)).collect()]
    assert sorted(kept, key=str) == ["K ", None] or sorted(kept, key=str) == [None, "K "]


def test_like_modes(spark):
    df = spark.createDataFrame([("xxab",), ("abQQyz",), ("a_b",), ("aXb",)], "m string")
    rows = df.select(matches_anchored("m", "ab%yz").alias("a"),
                     matches_any_fragment("m", "ab%yz").alias("f")).collect()
    assert [(r.a, r.f) for r in rows] == [(False, True), (True, True), (False, False),
                                          (False, False)]
    # The underscore is a literal character, not a single-character wildcard.
    got = [r[0] for r in df.select(matches_anchored("m", "a_b")).collect()]
    assert got == [False, False, True, False]


def test_parents_and_leaves(spark):
    accounts = spark.createDataFrame(
        [(2018, "6601", "销售费用", 1), (2018, "660108", "工资", 2), (2018, "66010801", "其他", 3),
         (2018, "660299", "孤儿", 2), (2019, "6601", "销售费用", 1)],
        "year int, account_code string, account_name string, level int")
    parents = {(r.year, r.account_code): (r.parent_code, r.path_label)
               for r in with_parent_account(accounts).collect()}
    assert parents[(2018, "6601")] == ("6601", "销售费用-销售费用")
    assert parents[(2018, "660108")] == ("6601", "销售费用-工资")
    assert parents[(2018, "66010801")] == ("660108", "工资-其他")
    assert parents[(2018, "660299")] == ("6602", None)
    leaves = {(r.year, r.account_code) for r in leaf_accounts(accounts).collect()}
    assert leaves == {(2018, "66010801"), (2018, "660299"), (2019, "6601")}


def test_item_classes_exactly_one_row(spark):
    classes = spark.createDataFrame(
        [("A", "c1", "B"), ("N", "c1n", None), ("W", "c1w", "　"), ("R", "x", "y"), ("R", "x", "y"),
         ("C", "p", "q"), ("C", "p", "r")], "item_code string, class1 string, class2 string")
    items = spark.createDataFrame([("A",), ("N",), ("W",), ("R",), ("C",), ("Z",)], "item_code string")
    got = {r.item_code: r.item_class for r in classify_items(items, classes).collect()}
    assert got == {"A": "B", "N": "c1n", "W": "c1w", "R": "其他", "C": "其他", "Z": "其他"}
