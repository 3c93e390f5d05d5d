"""Physical plan checks: predicates reach the scan, no Python in report plans."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.test_oracles import SQL_FILES, job_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
WRITES = {"sync_vouchers", "sync_accounts", "sync_staff", "sync_suppliers", "validate_vouchers",
          "build_sales_cost_mart", "build_payables_mart", "build_accruals_mart",
          "build_lease_cost_mart", "export_department_cost", "stream_voucher_sync",
          "stream_department_month_credits", "load_supplier_terms", "export_payables_ledger",
          "sync_departments", "lease_mart_search"}


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_department_cost_pushes_filters_and_prunes(spark, capsys):
    df = job_for("department_cost")(spark, str(data_root() / "sf0.01"))
    text = plan_text(df, capsys)
    assert "EqualTo(dept_code,K)" in text
    assert "GreaterThanOrEqual(bill_date,2018-01-01)" in text
    assert "memo" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", [p.stem for p in SQL_FILES])
def test_reports_stay_in_the_jvm(spark, capsys, name):
    if name in WRITES or name == "map_rows":
        pytest.skip("writes or runs user code by design")
    df = job_for(name)(spark, str(data_root() / "sf0.001"))
    text = plan_text(df, capsys)
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text, name
    assert "NestedLoopJoin" not in text, name


DATE_BOUNDED = {
    "vouchers_in_period": "bill_date", "credit_crosstab": "bill_date",
    "account_month_grid": "bill_date", "matrix_margins": "bill_date",
    "department_cost_by_name": "bill_date", "person_cost": "bill_date",
    "vendor_opening_balance": "bill_date",
    "payables_due_list": "bill_date", "open_receipts": "receipt_date",
    "detail_footer": "receipt_date", "sales_cost_detail": "ship_date",
    "class_share_of_total": "ship_date", "facet_values": "receipt_date",
}


@pytest.mark.parametrize("name", sorted(DATE_BOUNDED))
def test_date_bounds_reach_the_scan(spark, capsys, name):
    df = job_for(name)(spark, str(data_root() / "sf0.001"))
    text = plan_text(df, capsys)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    column = DATE_BOUNDED[name]
    assert any(f"ThanOrEqual({column}," in line or f"LessThan({column}," in line
               or f"GreaterThan({column}," in line for line in pushed), (name, pushed)


def test_opening_balances_read_no_memos(spark, capsys):
    from finspark.plans.payables import posting_amounts
    from finspark.sources.tables import SourceTables
    t = SourceTables(spark, str(data_root() / "sf0.01"))
    history = posting_amounts(t.gl_entries, t.ledger_accounts, t.suppliers)
    assert "memo" not in plan_text(history.groupBy("vendor_code").sum("credit"), capsys)
