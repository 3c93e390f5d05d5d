"""Reports on empty inputs: no failures, and totals behave as documented."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from finspark.operators.ordering import number_rows
from finspark.operators.windows import running_sum
from finspark.plans import accruals, expenses, leases, payables, sales
from finspark.schemas import SCHEMAS
from tests.helpers import frame


def empty(spark, name):
    return frame(spark, name, [])


def test_expense_reports_are_empty(spark):
    gl, acc, staff = empty(spark, "gl_entries"), empty(spark, "ledger_accounts"), empty(spark, "staff")
    assert expenses.department_cost(gl, acc).count() == 0
    assert expenses.person_cost(gl, acc, staff).count() == 0
    assert expenses.department_cost_by_name(gl, acc).count() == 0
    assert expenses.credit_crosstab(gl).count() == 0
    grand = expenses.matrix_margins(gl, acc).collect()
    assert [(r.row_kind, r.credit) for r in grand] == [("grand_total", D(0))]


def test_payables_reports_are_empty(spark):
    gl, acc, vendors = empty(spark, "gl_entries"), empty(spark, "ledger_accounts"), empty(spark, "suppliers")
    fact = payables.payables_fact(gl, acc, vendors)
    assert payables.payables_ledger(fact).count() == 0
    assert payables.vendor_running_balance(gl).count() == 0
    assert payables.vendor_balance_rollforward(gl).count() == 0
    assert payables.vendors_by_total(gl).count() == 0


def test_accrual_sales_and_lease_reports_are_empty(spark):
    open_lines = accruals.open_receipts(empty(spark, "receipt_lines"), empty(spark, "suppliers"),
                                        empty(spark, "supplier_terms"))
    assert accruals.accrual_schedule(open_lines).count() == 0
    assert accruals.accrual_breakdown(open_lines).count() == 0
    ship, cost, cls = empty(spark, "shipment_lines"), empty(spark, "cost_ledger"), empty(spark, "item_classes")
    assert sales.sales_rollup(ship).count() == 0
    assert sales.class_share_of_total(ship).count() == 0
    footer = sales.sales_cost_detail(ship, cost, cls).collect()
    assert [r.row_kind for r in footer] == ["footer"] and footer[0].quantity is None
    assert leases.lease_cost(empty(spark, "device_leases"), empty(spark, "instalments"),
                             empty(spark, "stock_txns")).count() == 0


def test_scalable_operators_on_empty_frames(spark):
    df = spark.createDataFrame([], "k string, d date, id long, v decimal(19,4)")
    assert number_rows(df, [F.col("k")]).count() == 0
    assert running_sum(df, ["k"], "d", "id", {"run": F.col("v")}).count() == 0
