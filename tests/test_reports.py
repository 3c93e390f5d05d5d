"""Report-level worked cases and invariants on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from finspark.operators.aggregates import opening_balance, year_activity
from finspark.plans.accruals import accrual_schedule, open_receipts
from finspark.plans.expenses import department_cost
from finspark.plans.leases import lease_cost
from finspark.plans.payables import payables_fact, payables_ledger
from tests.helpers import frame

d = dt.date


def test_department_cost_months_and_totals(spark):
    accounts = frame(spark, "ledger_accounts", [
        dict(year=2018, account_code="6601", account_name="费用", account_class="损益", level=1,
             by_person=False, by_dept=True, is_leaf=True)])
    gl = frame(spark, "gl_entries", [
        dict(voucher_id=1, bill_date=d(2018, 1, 31), year=2018, account_code="6601",
             debit=D(0), credit=D(10), dept_code="K"),
        dict(voucher_id=1, bill_date=d(2018, 1, 31), year=2018, account_code="6601",
             debit=D(0), credit=D(10), dept_code="K"),  # exact repeat counts once
        dict(voucher_id=2, bill_date=d(2018, 2, 1), year=2018, account_code="6601",
             debit=D(99), credit=D(5), dept_code="K"),
        dict(voucher_id=3, bill_date=d(2018, 4, 1), year=2018, account_code="6601",
             debit=D(0), credit=D(7), dept_code="K"),
        dict(voucher_id=4, bill_date=d(2018, 2, 2), year=2018, account_code="6601",
             debit=D(0), credit=D(1000), dept_code="K "),  # another department
    ])
    rows = department_cost(gl, accounts, "K", "2018-01", "2018-03").collect()
    cells = {r.month: r.credit for r in rows if r.row_kind == "cell"}
    assert cells == {d(2018, 1, 1): D(10), d(2018, 2, 1): D(5), d(2018, 3, 1): D(0)}
    totals = {r.row_kind: r.credit for r in rows if r.row_kind in ("account_total", "grand_total")}
    assert totals == {"account_total": D(15), "grand_total": D(15)}
    assert sum(1 for r in rows if r.row_kind == "month_total") == 3
    empty = department_cost(gl, accounts, "B", "2018-01", "2018-03")
    assert empty.count() == 0


def test_opening_balance_counts_every_posting(spark):
    df = spark.createDataFrame(
        [("V", d(2018, 1, 1), D(100), D(0)), ("V", d(2018, 2, 1), D(100), D(0)),
         ("V", d(2018, 3, 1), D(0), D(30)), ("V", d(2019, 1, 1), D(500), D(0))],
        "vendor_code string, bill_date date, credit decimal(19,4), debit decimal(19,4)")
    every = opening_balance(df, ["vendor_code"], d(2019, 1, 1)).first()
    merged = opening_balance(df, ["vendor_code"], d(2019, 1, 1), distinct_amounts=True).first()
    assert every.opening == D(170)
    assert merged.opening == D(70)


def _ledger_inputs(spark):
    accounts = frame(spark, "ledger_accounts", [
        dict(year=y, account_code="220201", account_name="人民币", account_class="负债", level=2,
             by_person=False, by_dept=False, is_leaf=True) for y in (2018, 2019)])
    vendors = frame(spark, "suppliers", [dict(vendor_code="V1", vendor_name="甲"),
                                         dict(vendor_code="V2", vendor_name="乙")])

    def line(i, day, debit, credit, vendor="V1"):
        return dict(voucher_id=i, sign="记", number=i, bill_date=day, year=day.year,
                    account_code="220201", vendor_code=vendor, debit=D(debit), credit=D(credit))

    gl = frame(spark, "gl_entries", [
        line(1, d(2018, 5, 1), 0, 100), line(2, d(2018, 6, 1), 0, 100), line(3, d(2018, 7, 1), 30, 0),
        line(10, d(2019, 1, 5), 170, 0), line(11, d(2019, 1, 5), 20, 0), line(12, d(2019, 2, 1), 0, 50),
        line(13, d(2019, 1, 3), 0, 8, "V2")])
    return gl, accounts, vendors


def test_payables_ledger_rolls_forward(spark):
    gl, accounts, vendors = _ledger_inputs(spark)
    fact = payables_fact(gl, accounts, vendors)
    rows = payables_ledger(fact, "2019-01", "2019-03").orderBy("vendor_rank", "seq").collect()
    v1 = [r for r in rows if r.vendor_code == "V1"]
    assert [(r.seq, r.row_kind) for r in v1] == [(0, "opening"), (1, "posting"), (2, "posting"),
                                                (3, "posting"), (4, "subtotal")]
    assert [r.balance for r in v1] == [D(170), D(0), D(-20), D(30), D(30)]
    assert [r.direction for r in v1] == ["贷", "平", "借", "贷", "贷"]
    assert [r.abs_balance for r in v1][2] == D(20)
    assert (v1[-1].debit, v1[-1].credit) == (D(190), D(50))
    # V2 posts first (2019-01-03), so it ranks first.
    assert {r.vendor_code: r.vendor_rank for r in rows} == {"V2": 1, "V1": 2}


def test_accrual_schedule_buckets_add_up(spark):
    vendors = frame(spark, "suppliers", [dict(vendor_code="V1", vendor_name="甲")])
    lookup = frame(spark, "supplier_terms", [dict(vendor_name="甲", terms_name="月结30天", seq=1)])
    receipts = frame(spark, "receipt_lines", [
        dict(line_id=1, receipt_id=1, receipt_date=d(2018, 6, 20), order_no="PO1",
             warehouse_name="原料仓", vendor_code="V1", currency="人民币", item_code="I",
             quantity=D(1), net=D(90), tax=D(10), gross=D(100), po_terms_code="01",
             po_terms_name="月结30天"),
        dict(line_id=2, receipt_id=2, receipt_date=d(2018, 5, 2), order_no="PO2",
             warehouse_name="原料仓", vendor_code="V1", currency="人民币", item_code="I",
             quantity=D(1), net=D(45), tax=D(5), gross=D(50), po_terms_code="02",
             po_terms_name="预付货款"),
        dict(line_id=3, receipt_id=3, receipt_date=d(2018, 5, 3), order_no="PO3",
             warehouse_name="资产仓", vendor_code="V1", currency="人民币", item_code="I",
             quantity=D(1), net=D(1), tax=D(0), gross=D(999)),
    ])
    open_lines = open_receipts(receipts, vendors, lookup, "2018-06")
    rows = accrual_schedule(open_lines, "2018-06", d(2018, 7, 5)).collect()
    due = {r.due_date: r.due_amount for r in rows}
    assert due == {d(2018, 6, 15): D(50), d(2018, 8, 15): D(100)}
    r0 = rows[0]
    assert (r0.gross, r0.prepaid, r0.on_delivery, r0.vendor_terms) == (D(150), D(0), D(0), "月结30天")
    assert r0.gross == r0.prepaid + r0.on_delivery + sum(due.values())


def test_year_activity_months(spark):
    inst = frame(spark, "instalments", [
        dict(arap_id=i, contract_id="C", period=i, state=1, paid_ms=1, invoiced=D(1),
             invoiced_ms=int(dt.datetime(y, m, dd, 12).timestamp() * 1000))
        for i, (y, m, dd) in enumerate([(2017, 12, 5), (2018, 1, 5), (2018, 1, 20), (2018, 2, 5)])])
    base = year_activity(inst, ["contract_id"], d(2018, 6, 30)).first()
    legacy = year_activity(inst, ["contract_id"], d(2018, 6, 30), count_other=True).first()
    assert (base.year_invoices, base.year_months, base.total_invoiced) == (3, 2, D(4))
    assert legacy.year_months == 3


def test_lease_cost_rounds_each_step(spark):
    ms = int(dt.datetime(2019, 3, 1, 12).timestamp() * 1000)
    leases = frame(spark, "device_leases", [
        dict(contract_id="C", serial="S1", contract_no="N", contract_type=1, model="M",
             start_ms=ms, term_months=18, periods=18, amount=D(1)),
        dict(contract_id="C", serial="S2", contract_no="N", contract_type=1, model="M",
             start_ms=ms, term_months=18, periods=18, amount=D(1))])
    inst = frame(spark, "instalments", [
        dict(arap_id=1, contract_id="C", serial="S1", period=1, state=1, paid_ms=ms,
             invoiced_ms=ms, invoiced=D(5)),
        dict(arap_id=2, contract_id="C", serial="S1", period=2, state=1, paid_ms=ms,
             invoiced_ms=ms + 40 * 86_400_000, invoiced=D(5))])
    stock = frame(spark, "stock_txns", [dict(txn_id=1, model="M", serial="S1", cost=D(10000))])
    rows = {r.serial: r for r in lease_cost(leases, inst, stock, d(2019, 12, 31)).collect()}
    s1 = rows["S1"]
    assert (s1.monthly, s1.year_cost, s1.reduced) == (D("277.78"), D("555.56"), D("500.00"))
    assert s1.term_label == "1年18期" and s1.year_months == 2
    # The second device of the contract shows the same invoicing but has no cost.
    s2 = rows["S2"]
    assert s2.year_months == 2 and s2.device_cost is None and s2.monthly is None


def test_payables_ledger_legacy_opening_merges_equal_postings(spark):
    gl, accounts, vendors = _ledger_inputs(spark)
    fact = payables_fact(gl, accounts, vendors)
    legacy = payables_ledger(fact, "2019-01", "2019-03", distinct_amounts=True)
    opening = {r.vendor_code: r.balance for r in legacy.filter("row_kind = 'opening'").collect()}
    assert opening == {"V1": D(70), "V2": D(0)}


def test_period_past_the_schedule_is_ignored_but_counted_this_year(spark):
    from finspark.plans.leases import lease_schedule, lease_year_activity
    ms = int(dt.datetime(2019, 5, 1, 12).timestamp() * 1000)
    leases = frame(spark, "device_leases", [
        dict(contract_id="C", serial="S", contract_no="N", contract_type=1, model="M",
             start_ms=ms, term_months=36, periods=36, amount=D(1))])
    inst = frame(spark, "instalments", [
        dict(arap_id=1, contract_id="C", serial="S", period=36, state=1, paid_ms=ms,
             invoiced_ms=ms, invoiced=D(5)),
        dict(arap_id=2, contract_id="C", serial="S", period=37, state=1, paid_ms=ms,
             invoiced_ms=ms, invoiced=D(7))])
    assert [r.period for r in lease_schedule(leases, inst).collect()] == [36]
    act = lease_year_activity(leases, inst, d(2019, 12, 31)).first()
    assert (act.year_invoices, act.total_invoiced) == (2, D(12))


def test_mart_search_by_pay_date_text(spark):
    import tempfile
    from finspark.plans.leases import build_lease_cost_mart, lease_schedule, search_lease_mart
    from finspark.sources.tables import SourceTables
    from tests.conftest import data_root
    t = SourceTables(spark, str(data_root() / "sf0.01"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    build_lease_cost_mart(t.device_leases, t.instalments, t.stock_txns, path)
    mart = spark.read.parquet(path)
    got = {(r.contract_id, r.serial) for r in search_lease_mart(mart, paid_text="2019-03").collect()}
    sched = lease_schedule(t.device_leases, t.instalments).filter(
        F.date_format("paid_date", "yyyy-MM-dd").contains("2019-03"))
    # Mart devices are those with a kept instalment; the schedule covers the same ones.
    expected = {(r.contract_id, r.serial) for r in sched.select("contract_id", "serial").distinct().collect()}
    assert got == expected and got
    none = search_lease_mart(mart, paid_text="2019-03", company="no such agent")
    assert none.count() == 0


def test_schedule_adds_up_when_lines_are_later_than_the_report_month(spark):
    from finspark.plans.accruals import accrual_schedule, open_receipts
    from finspark.sources.tables import SourceTables
    from tests.conftest import data_root
    t = SourceTables(spark, str(data_root() / "sf0.01"))
    lines = open_receipts(t.receipt_lines, t.suppliers, t.supplier_terms, "2019-12")
    schedule = accrual_schedule(lines, "2019-06")
    sums = schedule.groupBy("vendor_name").agg(
        F.first("gross").alias("gross"), (F.first("prepaid") + F.first("on_delivery") + F.sum("due_amount")).alias("parts"))
    assert sums.count() > 0 and sums.where("gross != parts").count() == 0


def test_aging_settles_the_oldest_invoices_first(spark):
    # Made up: credits of 100 aged 46 days and 50 aged 11 days, debits of 30.
    from finspark.plans.payables import payables_aging
    from tests.helpers import frame
    base = {"account_code": "220201", "vendor_code": "V", "debit": D(0), "credit": D(0)}
    lines = frame(spark, "gl_entries", [
        {**base, "voucher_id": 1, "bill_date": dt.date(2019, 11, 15), "credit": D(100)},
        {**base, "voucher_id": 2, "bill_date": dt.date(2019, 12, 20), "credit": D(50)},
        {**base, "voucher_id": 3, "bill_date": dt.date(2019, 12, 21), "debit": D(30)}])
    assert tuple(payables_aging(lines).first()) == ("V", D(120), D(50), D(70), D(0), D(0))
