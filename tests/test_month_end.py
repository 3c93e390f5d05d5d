"""Month-end close and balances on hand-built lines.  All bookings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from finspark.plans import month_end
from finspark.plans.payables import run_payables_ledger
from finspark.schemas import SCHEMAS
from finspark.sources.tables import SourceTables
from finspark.streaming import vouchers
from tests.conftest import assert_same_rows, data_root

DAY = dt.date.fromisoformat


def line(number, day, entered, debit=0, credit=0, vendor="V1", account="220201", dept=None):
    day = DAY(day)
    return (number, "转", number, 1, day, day.year, day.month, None, account, Decimal(debit), Decimal(credit),
            dept, None, vendor, dt.datetime.fromisoformat(entered))


def ledger(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["gl_entries"])


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


LINES = [line(1, "2019-03-20", "2019-05-05", credit=100), line(2, "2019-01-31", "2019-02-10", credit=7),
         line(3, "2019-02-01", "2019-03-11", debit=2), line(4, "2019-04-02", "2019-04-02", credit=5, account="2202"),
         line(5, "2019-04-02", "2019-04-02", credit=5, account="1001"), line(6, "2019-04-02", "2019-04-02", credit=5, vendor=None)]


def balances(spark, store):
    rows = month_end.month_end_balances(month_end.stored_balances(spark, store)).collect()
    return {(r.account_code, str(r.month)[:7]): (int(r.closing), int(r.at_close), int(r.late_change)) for r in rows}


def test_balances_show_what_late_postings_changed(spark):
    store = new_folder()
    month_end.record_lines(ledger(spark, LINES), store, "2019-05")
    assert balances(spark, store) == {
        ("220201", "2019-01"): (7, 7, 0), ("220201", "2019-02"): (5, 7, -2), ("220201", "2019-03"): (105, 5, 100),
        ("220201", "2019-04"): (105, 105, 0), ("220201", "2019-05"): (105, 105, 0),
        ("2202", "2019-04"): (5, 5, 0), ("2202", "2019-05"): (5, 5, 0)}


def test_portions_order_and_repeats_change_nothing(spark):
    whole = new_folder()
    month_end.record_lines(ledger(spark, LINES), whole, "2019-05")
    for seed in (1, 2):
        lines, store = LINES * 2, new_folder()
        random.Random(seed).shuffle(lines)
        for part in (lines[:4], lines[4:5], lines[5:], []):
            month_end.record_lines(ledger(spark, part), store, "2019-05")
        assert balances(spark, store) == balances(spark, whole)
        assert month_end.stored_lines(spark, store).count() == len(LINES)


def test_stopped_run_is_made_good_by_the_next(spark, monkeypatch):
    store = new_folder()
    month_end.record_lines(ledger(spark, LINES[1:]), store, "2019-05")
    with monkeypatch.context() as patch:
        patch.setattr(month_end, "replace_months", lambda *a: 1 / 0)  # lines are written, balances are not
        try:
            month_end.record_lines(ledger(spark, LINES[:1]), store, "2019-05")
        except ZeroDivisionError:
            pass
    month_end.record_lines(ledger(spark, LINES[:1]), store, "2019-05")
    assert balances(spark, store)["220201", "2019-03"] == (105, 5, 100)


def test_later_year_end_fills_the_months_between(spark):
    store = new_folder()
    month_end.record_lines(ledger(spark, LINES), store, "2019-05")
    month_end.record_lines(ledger(spark, [line(9, "2019-09-01", "2019-09-01", credit=1)]), store, "2019-10")
    found = balances(spark, store)
    assert [found["220201", f"2019-{m:02}"][0] for m in range(5, 11)] == [105, 105, 105, 105, 106, 106]


def test_quarter_reads_its_lines_and_one_snapshot(spark):
    source, store = str(data_root() / "sf0.01"), new_folder()
    t = SourceTables(spark, source)
    late = F.col("entered_at") >= "2019-02-01"
    month_end.record_lines(t.gl_entries.where(~late), store, "2019-12")
    month_end.record_lines(t.gl_entries.where(late), store, "2019-12")
    found = month_end.payables_ledger_from_store(spark, store, t.ledger_accounts, t.suppliers, "2019-01", "2019-03")
    assert_same_rows(found.collect(), run_payables_ledger(spark, source).collect())
    read = {f.split("month=")[1][:7] for f in month_end.stored_lines(spark, store).where(
        (F.col("month") >= "2019-01-01") & (F.col("month") < "2019-04-01")).inputFiles()}
    assert "2019-01" in read


def test_close_writes_agreeing_reports_without_deduplicating_again(spark):
    chart = [(2019, "2202", "应付账款", "负债", 1, False, False, False), (2019, "220201", "人民币", "负债", 2, False, False, True),
             (2019, "6602", "管理费用", "损益", 1, False, True, True)]
    lines = [line(1, "2019-06-03", "2019-06-03", credit=10), line(2, "2019-06-04", "2019-06-04", debit=4),
             line(3, "2019-06-04", "2019-06-04", debit=6, credit=9, vendor=None, account="6602", dept="K"),
             line(4, "2019-05-04", "2019-05-04", credit=50), line(5, "2019-06-30", "2019-07-30", debit=1, account="9999", vendor=None)]
    path = new_folder()
    tables = [spark.createDataFrame(chart, SCHEMAS["ledger_accounts"]),
              spark.createDataFrame([("K", "Works", 1, True, None)], SCHEMAS["departments"]),
              spark.createDataFrame([("V1", "Maker", None, None, None, None)], SCHEMAS["suppliers"])]
    for vouchers in (lines[:1], lines * 3):  # the second run replaces all that the first one wrote
        found = {r.report: r[1:] for r in month_end.month_end_close(ledger(spark, vouchers), *tables, "2019-06", path).collect()}
    assert found == {"ledger": (5, Decimal(11), Decimal(19)), "trial_balance": (4, Decimal(11), Decimal(19)),
                     "expenses": (4, None, Decimal(9)), "payables": (4, Decimal(4), Decimal(10))}
    prepared = month_end.mark_distinct(spark.read.parquet(f"{path}/ledger"))
    plan = month_end.trial_balance(prepared, tables[0])._jdf.queryExecution().toString()
    assert "hashpartitioning(voucher_id" not in plan and "voucher_id" not in plan.split("== Physical Plan ==")[1]


def test_lines_are_made_distinct_and_laid_out_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vouchers, "SLICE_LINES", 2)
    lines = ledger(spark, LINES * 3 + [(*LINES[0][:4], None, *LINES[0][5:])]).withColumn("month", F.trunc("bill_date", "month"))
    sizes = {r[0]: r[1] for r in lines.groupBy("month").count().collect()}
    found = vouchers.distinct_in_months(lines, sizes)
    assert_same_rows(found.collect(), lines.distinct().collect())
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
