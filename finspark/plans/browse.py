"""Interactive browsing operations over report tables.

Comparison and chained filters, membership and range filters, keyword search, shared
selections across tables, row marking and deletion with counts, fixed column layouts,
conditional totals, footers, user row maps and report exports.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import SUBCONTRACT_WAREHOUSE
from finspark.operators.aggregates import conditional_totals, with_footer
from finspark.operators.custom import map_rows
from finspark.operators.filters import between_exclusive, chain_predicate, compare, conform, \
    cross_filter, delete_where, in_period, keyword_predicate, update_where
from finspark.operators.ordering import materialize
from finspark.plans.common import distinct_lines, report_count
from finspark.plans.expenses import department_cost
from finspark.sources.sinks import export_report, mart_path
from finspark.sources.tables import SourceTables


def run_filter_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir).shipment_lines
    pred = compare("unit_price", ">=", 500) & compare("currency", "!=", "人民币")
    return s.filter(pred).select("line_id", "unit_price", "currency")


def run_filter_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines
    chain = [("warehouse_name", "=", SUBCONTRACT_WAREHOUSE), ("or", ("currency", "=", "美元")),
             ("and", ("quantity", "<", 0))]
    return r.filter(chain_predicate(chain)).select("line_id")


def run_filter_between_exclusive(spark: SparkSession, source_dir: str,
                                 bounds: tuple[int, int] = (100, 10)) -> DataFrame:
    s = SourceTables(spark, source_dir).shipment_lines
    return s.filter(between_exclusive("quantity", *bounds)).select("line_id", "quantity")


def run_keyword_search(spark: SparkSession, source_dir: str, keyword: str = "轴承",
                       currency: str | None = "人民币",
                       vendor: str | None = None) -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines
    pred = keyword_predicate(keyword, ["item_name", "spec", "order_no"],
                             {"currency": currency, "vendor_code": vendor})
    return r.filter(pred).select("line_id")


CROSS_TABLES = ("receipt_lines", "shipment_lines", "suppliers", "gl_entries", "device_leases")


def run_cross_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept per table under shared selections (currency 美元; two vendors)."""
    t = SourceTables(spark, source_dir)
    tables = {name: t[name] for name in CROSS_TABLES}
    kept = cross_filter(tables, {"currency": ["美元"], "vendor_code": ["00000001", "00000002"]})
    parts = [df.agg(F.count(F.lit(1)).alias("kept_rows")).select(
        F.lit(name).alias("table_name"), "kept_rows") for name, df in kept.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_mark_rows_where(spark: SparkSession, source_dir: str,
                        before: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Flag receipt lines unsettled and received before ``before``; log the count."""
    r = SourceTables(spark, source_dir).receipt_lines.select("line_id", "settled_date",
                                                            "receipt_date")
    base = r.withColumn("overdue", F.lit(False))
    pred = F.col("settled_date").isNull() & (F.col("receipt_date") < F.lit(before))
    marked, counter = update_where(base, pred, {"overdue": True})
    report_count(base, counter, "rows marked overdue")
    return marked.select("line_id", "overdue")


def run_delete_rows_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove instalments whose state is not paid (null state kept); log the count."""
    inst = SourceTables(spark, source_dir).instalments.select("arap_id", "state")
    kept, counter = delete_where(inst, F.col("state") != F.lit(1))
    report_count(inst, counter, "instalment rows removed")
    return kept


def run_conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    v = SourceTables(spark, source_dir).suppliers
    return conform(v, [("code", "vendor_code", T.StringType()),
                       ("name", "vendor_name", T.StringType()),
                       ("terms", "terms_name", T.StringType()),
                       ("region", "region", T.StringType())])


def run_conditional_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines
    return conditional_totals(r, ["vendor_code"], {
        "sub_gross": ("sum", "gross", F.col("warehouse_name") == F.lit(SUBCONTRACT_WAREHOUSE)),
        "open_lines": ("count", None, F.col("settled_date").isNull()),
        "lines": ("count", None, None)})


def run_detail_footer(spark: SparkSession, source_dir: str, month: str = "2019-06") -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines
    rows = in_period(r, "receipt_date", month, month).select(
        "line_id", "quantity", "net", "tax", "gross")
    out = with_footer(rows, ["quantity", "net", "tax", "gross"], places=3)
    return out.select("row_kind", "line_id", "quantity", "net", "tax", "gross")


def voucher_effect(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example row code: signed effect of each line on payables (credit - debit) and
    the memo length in characters."""
    return pd.DataFrame({
        "voucher_id": pdf["voucher_id"],
        "effect": pdf["credit"] - pdf["debit"],
        "memo_chars": pdf["memo"].fillna("").str.len().astype("int64"),
    })


def run_map_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    lines = distinct_lines(gl.select("voucher_id", "memo", "debit", "credit"))
    return map_rows(lines, voucher_effect,
                    "voucher_id long, effect decimal(19,4), memo_chars long")


def export_department_cost(report: DataFrame, json_path: str, csv_path: str) -> DataFrame:
    """Write a department matrix as JSON records and as a labelled CSV sheet.

    The report (a bounded matrix) is materialised once so both exports and the
    returned rows come from the same computation.
    """
    fixed = materialize(report)
    export_report(fixed, json_path, "json", single_file=True)
    export_report(fixed, csv_path, "csv", single_file=True)
    return fixed


def run_export_department_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    report = department_cost(t.gl_entries, t.ledger_accounts, "K", "2018-01", "2018-06")
    return export_department_cost(report,
                                  mart_path(spark, "exports/department_cost_json", source_dir),
                                  mart_path(spark, "exports/department_cost_csv", source_dir))
