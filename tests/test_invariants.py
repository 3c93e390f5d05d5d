"""Invariants of the reports on the sf0.01 tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from finspark.plans import accruals, expenses, payables
from finspark.sources.tables import SourceTables
from tests.conftest import assert_same_rows, data_root


def tables(spark):
    return SourceTables(spark, str(data_root() / "sf0.01"))


def test_ledger_closing_is_opening_plus_credits_minus_debits(spark):
    t = tables(spark)
    fact = payables.payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers)
    rows = payables.payables_ledger(fact).collect()
    by_vendor = defaultdict(list)
    for r in rows:
        by_vendor[r.vendor_code].append(r)
    assert by_vendor
    for vendor, vrows in by_vendor.items():
        vrows.sort(key=lambda r: r.seq)
        opening, postings, subtotal = vrows[0], vrows[1:-1], vrows[-1]
        assert opening.row_kind == "opening" and subtotal.row_kind == "subtotal"
        credits = sum((r.credit for r in postings), D(0))
        debits = sum((r.debit for r in postings), D(0))
        assert subtotal.balance == opening.balance + credits - debits
        assert postings[-1].balance == subtotal.balance
        assert (subtotal.credit, subtotal.debit) == (credits, debits)


def test_accrual_buckets_add_up_to_gross(spark):
    t = tables(spark)
    open_lines = accruals.open_receipts(t.receipt_lines, t.suppliers, t.supplier_terms)
    rows = accruals.accrual_schedule(open_lines).collect()
    per_vendor = defaultdict(lambda: D(0))
    heads = {}
    for r in rows:
        per_vendor[r.vendor_name] += r.due_amount
        heads[r.vendor_name] = r
    for name, r in heads.items():
        assert r.gross == r.prepaid + r.on_delivery + per_vendor[name]
    breakdown = {r.vendor_name: r for r in accruals.accrual_breakdown(open_lines).collect()}
    for name, r in heads.items():
        assert breakdown[name].purchased + breakdown[name].subcontracted == r.gross


def test_matrix_totals_equal_their_cells(spark):
    t = tables(spark)
    rows = expenses.department_cost(t.gl_entries, t.ledger_accounts).collect()
    cells = [r for r in rows if r.row_kind == "cell"]
    grand = [r for r in rows if r.row_kind == "grand_total"][0]
    assert grand.credit == sum((r.credit for r in cells), D(0))
    for r in rows:
        if r.row_kind == "account_total":
            assert r.credit == sum((c.credit for c in cells if c.account_code == r.account_code), D(0))
        if r.row_kind == "month_total":
            assert r.credit == sum((c.credit for c in cells if c.month == r.month), D(0))


def test_rollforward_ends_at_the_vendor_net(spark):
    t = tables(spark)
    roll = payables.vendor_balance_rollforward(t.gl_entries)
    last = {r.vendor_code: r.closing for r in roll.filter(F.col("month") == "2019-12-01").collect()}
    lines = payables.payables_lines(t.gl_entries, "vendor_code", "debit", "credit")
    net = {r.vendor_code: r.net for r in lines.groupBy("vendor_code").agg(
        F.sum(F.col("credit") - F.col("debit")).alias("net")).collect()}
    assert last == net
    running = payables.vendor_running_balance(t.gl_entries)
    final = running.groupBy("vendor_code").agg(
        F.max_by("balance", F.struct("bill_date", "voucher_id")).alias("b")).collect()
    assert {r.vendor_code: r.b for r in final} == net


def test_results_do_not_depend_on_partitioning(spark):
    t = tables(spark)
    gl = t.gl_entries
    for parts in (1, 13):
        shuffled = gl.repartition(parts)
        a = expenses.matrix_margins(gl, t.ledger_accounts).collect()
        b = expenses.matrix_margins(shuffled, t.ledger_accounts).collect()
        assert_same_rows(a, b)
        c = payables.vendor_running_balance(gl).collect()
        d = payables.vendor_running_balance(shuffled).collect()
        assert_same_rows(c, d)
