"""Voucher-line ledger: mart refreshes, checks and everyday ledger queries.

The ledger extract may hold exact copies of a line; every query here counts a line
once (see :func:`finspark.plans.common.distinct_lines`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.functions.dates import month_start
from finspark.functions.text import matches_anchored, matches_any_fragment, voucher_number
from finspark.operators.aggregates import facet_values, money_sum, sum_by
from finspark.operators.filters import in_period, membership
from finspark.operators.joins import restrict_to
from finspark.operators.ordering import find_first, materialize, page
from finspark.plans.common import distinct_lines
from finspark.sources.sinks import mart_path, overwrite_mart, sync_snapshot
from finspark.sources.tables import SourceTables

VOUCHER_COLUMNS = ["voucher_id", "sign", "number", "line_no", "bill_date", "year", "period",
                   "memo", "account_code", "debit", "credit", "dept_code", "person_code",
                   "vendor_code", "entered_at"]


# ---------------------------------------------------------------- mart refreshes


def voucher_mart_rows(vouchers: DataFrame) -> DataFrame:
    """Distinct voucher lines with their ``month``, laid out for a month-partitioned write.

    The ``distinct`` runs first: its map-side partial aggregation collapses copies of a
    line inside each task, so even a line copied a million times reaches the shuffle at
    most once per task.  The mart write then rebalances the unique lines by month.
    """
    rows = vouchers.select(*VOUCHER_COLUMNS).withColumn("month", month_start("bill_date"))
    return rows.distinct()


def sync_vouchers(vouchers: DataFrame, path: str) -> DataFrame:
    """Full refresh of the voucher-line mart, partitioned by month."""
    return overwrite_mart(voucher_mart_rows(vouchers), path, partition_by=["month"])


def run_sync_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sync_vouchers(t.gl_entries, mart_path(spark, "vouchers", source_dir))


def _sync_copy(spark: SparkSession, source_dir: str, name: str, mart: str) -> DataFrame:
    df = SourceTables(spark, source_dir)[name]
    return overwrite_mart(df, mart_path(spark, mart, source_dir))


def run_sync_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sync_copy(spark, source_dir, "ledger_accounts", "accounts")


def run_sync_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sync_copy(spark, source_dir, "staff", "people")


def run_sync_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sync_copy(spark, source_dir, "suppliers", "vendors")


def run_sync_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the department mart, every column copied as stored."""
    return _sync_copy(spark, source_dir, "departments", "departments")


MASTER_COLUMNS = {
    "ledger_accounts": ["year", "account_code", "account_name", "account_class", "level",
                        "by_person", "by_dept", "is_leaf"],
    "staff": ["person_code", "person_name", "dept_code"],
    "suppliers": ["vendor_code", "vendor_name", "terms_code", "terms_name"],
}


def run_sync_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the master-data marts (accounts, people, vendors) in one job;
    returns the row count written per table."""
    t = SourceTables(spark, source_dir)
    written = sync_snapshot({name: t[name] for name in MASTER_COLUMNS}, MASTER_COLUMNS,
                            mart_path(spark, "master", source_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- checks


def check_vouchers(vouchers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct voucher lines with the first rule each fails (``reason``, null if none).

    Rules in order: ``unknown_account`` (no chart row of the line's year and code),
    ``date_mismatch`` (year or period differ from the bill date), ``two_sided`` (debit
    and credit both non-zero).
    """
    chart = F.broadcast(accounts.select("year", "account_code").distinct()
                        .withColumn("_known", F.lit(True)))
    lines = distinct_lines(vouchers.select(*VOUCHER_COLUMNS))
    j = lines.join(chart, ["year", "account_code"], "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_account"))
              .when((F.col("year") != F.year("bill_date"))
                    | (F.col("period") != F.month("bill_date")), F.lit("date_mismatch"))
              .when((F.col("debit") != 0) & (F.col("credit") != 0), F.lit("two_sided")))
    return j.withColumn("reason", reason).drop("_known")


def validate_vouchers(vouchers: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Write passing lines to ``<path>/outcome=clean`` and failing lines with their
    reason to ``<path>/outcome=quarantine`` in one pass; return the failures."""
    checked = check_vouchers(vouchers, accounts).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean"))
        .otherwise(F.lit("quarantine")))
    # Two outcomes only: each task writes at most two task-sized files, no rebalance.
    written = overwrite_mart(checked, path, partition_by=["outcome"], rebalance=False)
    return written.filter(F.col("outcome") == "quarantine").select("voucher_id", "reason")


def run_validate_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return validate_vouchers(t.gl_entries, t.ledger_accounts,
                             mart_path(spark, "voucher_checks", source_dir))


def duplicate_vouchers(vouchers: DataFrame) -> DataFrame:
    """Voucher ids stored more than once, with the copy count and whether the copies
    differ in any column (nulls equal to nulls).

    Ids are counted first (a shuffle of one long per row); only rows of repeated ids
    are then shuffled whole to compare their columns.
    """
    counts = materialize(vouchers.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("copies"))
                         .filter(F.col("copies") > 1))
    repeated = vouchers.join(counts.select("voucher_id"), "voucher_id", "left_semi")
    diff = repeated.groupBy("voucher_id").agg(
        (F.count_distinct(F.struct(*[F.col(c) for c in VOUCHER_COLUMNS])) > 1)
        .alias("differing"))
    return counts.join(diff, "voucher_id").select("voucher_id", "copies", "differing")


def run_dedupe_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_vouchers(SourceTables(spark, source_dir).gl_entries)


def late_postings(vouchers: DataFrame, close_day: int = 10) -> DataFrame:
    """Lines keyed after their month was closed (after day ``close_day`` of the next
    month), counted and summed per posting month."""
    lines = distinct_lines(vouchers.select("voucher_id", "bill_date", "entered_at",
                                           "debit", "credit"))
    keyed = F.to_date("entered_at")
    closed = F.date_add(F.add_months(month_start("bill_date"), 1), close_day - 1)
    late = lines.filter(keyed > closed)
    return late.groupBy(month_start("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        money_sum("debit").alias("late_debit"), money_sum("credit").alias("late_credit"),
        F.max(F.datediff(keyed, F.col("bill_date"))).cast("int").alias("max_delay_days"))


def run_late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_postings(SourceTables(spark, source_dir).gl_entries)


# ---------------------------------------------------------------- everyday queries


def credit_by_account_month(vouchers: DataFrame) -> DataFrame:
    """Debit and credit totals and line counts per account, department and month."""
    lines = distinct_lines(vouchers.select("voucher_id", "account_code", "dept_code",
                                           "bill_date", "debit", "credit"))
    return sum_by(lines, ["account_code", "dept_code", month_start("bill_date").alias("month")],
                  ["debit", "credit"])


def run_credit_by_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return credit_by_account_month(SourceTables(spark, source_dir).gl_entries)


def run_vouchers_in_period(spark: SparkSession, source_dir: str, start: str = "2018-11",
                           end: str = "2019-02") -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    rows = in_period(gl, "bill_date", start, end)
    return distinct_lines(rows.select("voucher_id", "bill_date", "account_code", "credit"))


def run_voucher_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    lines = distinct_lines(gl.select("voucher_id", "sign", "number"))
    return lines.select("voucher_id", voucher_number("sign", "number").alias("voucher_no"))


def run_filter_in_list(spark: SparkSession, source_dir: str,
                       values: tuple[str, ...] = ("K", "A"), negate: bool = True) -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    rows = gl.filter(membership("dept_code", values, negate))
    return distinct_lines(rows.select("voucher_id", "dept_code"))


def run_filter_like(spark: SparkSession, source_dir: str, pattern: str = "报销%费") -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    lines = distinct_lines(gl.filter(F.col("memo").isNotNull()).select("voucher_id", "memo"))
    return lines.select("voucher_id", matches_anchored("memo", pattern).alias("anchored"),
                        matches_any_fragment("memo", pattern).alias("fragments"))


def run_first_matching_posting(spark: SparkSession, source_dir: str,
                               account: str = "220202", min_credit: int = 5000) -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    rows = gl.filter((F.col("account_code") == account) & (F.col("credit") >= min_credit))
    lines = distinct_lines(rows.select("voucher_id", "bill_date", "vendor_code", "credit"))
    return find_first(lines, None, [F.col("bill_date").asc(), F.col("voucher_id").asc()])


def run_page_of_postings(spark: SparkSession, source_dir: str, vendor: str = "00000001",
                         offset: int = 100, size: int = 50) -> DataFrame:
    gl = SourceTables(spark, source_dir).gl_entries
    lines = distinct_lines(gl.filter(F.col("vendor_code") == vendor)
                           .select("voucher_id", "bill_date", "debit", "credit"))
    out = page(lines, [F.col("bill_date").desc(), F.col("voucher_id").desc()], offset, size)
    return out.select(F.col("position").cast("int").alias("position"), "voucher_id", "bill_date", "debit", "credit")


def run_facet_values(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    t = SourceTables(spark, source_dir)
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return facet_values([
        (t.gl_entries, (F.col("bill_date") >= lo) & (F.col("bill_date") < hi)),
        (t.receipt_lines, (F.col("receipt_date") >= lo) & (F.col("receipt_date") < hi)),
    ], "vendor_code")


def run_vouchers_on_tracked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    chart = F.broadcast(t.ledger_accounts.filter(F.col("by_person"))
                        .select("year", "account_code"))
    lines = distinct_lines(t.gl_entries.select("voucher_id", "year", "account_code",
                                               "person_code", "credit"))
    return restrict_to(lines, chart, ["year", "account_code"]).select(
        "voucher_id", "account_code", "person_code", "credit")
