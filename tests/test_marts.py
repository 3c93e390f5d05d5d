"""Mart jobs: full refreshes are repeatable and replace earlier snapshots."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from finspark.plans.ledger import sync_vouchers, validate_vouchers
from finspark.plans.sales import run_approx_distinct_customers_by_month
from finspark.sources.sinks import export_report, overwrite_mart
from finspark.sources.tables import SourceTables, read_lookup
from finspark.schemas import SCHEMAS
from tests.conftest import data_root


def test_voucher_mart_refresh_is_repeatable(spark):
    src = str(data_root() / "odd")
    gl = SourceTables(spark, src).gl_entries
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vouchers"
    first = sync_vouchers(gl, path).collect()
    second = sync_vouchers(gl, path).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == gl.select("voucher_id").distinct().count()
    months = {d for d in os.listdir(path) if d.startswith("month=")}
    assert len(months) == gl.select(F.trunc("bill_date", "month")).distinct().count()
    # A smaller source replaces the whole previous snapshot.
    smaller = gl.filter(F.col("bill_date") < "2018-01-01")
    third = sync_vouchers(smaller, path)
    assert third.count() == smaller.select("voucher_id").distinct().count()
    assert third.filter(F.col("bill_date") >= "2018-01-01").count() == 0


def test_validation_splits_clean_and_quarantine(spark):
    src = str(data_root() / "odd")
    t = SourceTables(spark, src)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checks"
    bad = validate_vouchers(t.gl_entries, t.ledger_accounts, path)
    clean = spark.read.parquet(f"{path}/outcome=clean")
    total = t.gl_entries.select("voucher_id").distinct().count()
    assert bad.count() + clean.count() == total
    assert clean.filter(F.col("reason").isNotNull()).count() == 0


def test_approximate_distinct_customers_within_five_percent(spark):
    for sf in ("sf0.01", "odd"):
        src = str(data_root() / sf)
        approx = {r.month: r for r in run_approx_distinct_customers_by_month(spark, src).collect()}
        s = SourceTables(spark, src).shipment_lines
        exact = s.groupBy(F.trunc("ship_date", "month").alias("month")).agg(
            F.count_distinct(F.when(F.col("customer_code") != "", F.col("customer_code"))).alias("n"),
            F.count(F.lit(1)).alias("lines")).collect()
        assert len(exact) == len(approx)
        for r in exact:
            a = approx[r.month]
            assert a.lines == r.lines
            assert abs(a.customers - r.n) <= 0.05 * r.n
            assert a.customers == int(a.customers)


def test_lookup_csv_and_exports_round_trip(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up lookup rows for the test, with a blank name and a duplicate name.
    with open(f"{work}/terms.csv", "w", encoding="utf-8") as fh:
        fh.write("vendor_name,terms_name,seq\n甲公司,月结30天,1\n  ,现金,2\n甲公司,预付货款,3\n")
    lk = read_lookup(spark, f"{work}/terms.csv", SCHEMAS["supplier_terms"])
    assert lk.count() == 3 and dict(lk.dtypes)["seq"] == "bigint"
    df = spark.createDataFrame([("cell", "6601", 1.5)], "row_kind string, account_code string, v double")
    export_report(df, f"{work}/json", "json", single_file=True)
    back = spark.read.json(f"{work}/json").collect()
    assert back[0].account_code == "6601"
    overwrite_mart(df, f"{work}/mart")
    assert spark.read.parquet(f"{work}/mart").count() == 1
