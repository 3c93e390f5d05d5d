"""Each query against its independently written DuckDB reference SQL.

The SQL files sit beside the report code (``finspark/plans/sql``); every query runs on
the sf0.01 tables and on the small odd-data copy (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for

SQL_DIR = Path(__file__).resolve().parents[1] / "finspark" / "plans" / "sql"
MODULES = ["finspark.plans.accounts", "finspark.plans.accruals", "finspark.plans.browse",
           "finspark.plans.expenses", "finspark.plans.ledger", "finspark.plans.leases",
           "finspark.plans.month_end", "finspark.plans.margins", "finspark.plans.orders",
           "finspark.plans.lease_analysis", "finspark.plans.journal", "finspark.plans.vendors",
           "finspark.plans.payables", "finspark.plans.sales", "finspark.streaming.vouchers"]


def job_for(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, sql_file, dataset):
    source = str(data_root() / dataset)
    df = job_for(sql_file.stem)(spark, source)
    actual = df.collect()
    con = duck_for(source)
    rel = con.execute(sql_file.read_text(encoding="utf-8"))
    expected = rel.fetchall()
    names = [d[0] for d in rel.description]
    assert names == df.columns, f"columns {df.columns} vs reference {names}"
    assert_same_rows(actual, expected, df.columns)
