"""Payables: vendor postings, ledgers with running balances, due lists, roll-forwards.

A payables line is a voucher line with a vendor.  Balances are credits minus debits
(what the company owes).  Running balances use the slice-wise prefix sum of
:func:`finspark.operators.windows.running_sum`, so a vendor holding a large share of
all postings is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.config import LOCAL_CURRENCY_ACCOUNT, OPENING_LABEL, SUBTOTAL_LABEL
from finspark.functions.dates import due_date_monthly, month_range, month_start, parse_month
from finspark.functions.money import zero_money
from finspark.functions.terms import credit_days
from finspark.functions.text import balance_direction, voucher_number
from finspark.operators.aggregates import opening_balance, stack_sections
from finspark.operators.joins import latest_lookup, rejected_lookup_rows, resolve_terms, \
    with_parent_account
from finspark.operators.ordering import materialize, number_rows
from finspark.operators.windows import running_sum
from finspark.plans.common import distinct_lines
from finspark.schemas import MONEY
from finspark.sources.sinks import labelled_sheet, mart_path, overwrite_mart, write_table
from finspark.sources.tables import SourceTables

PAYABLES_PREFIX = "2202"


def payables_fact(vouchers: DataFrame, accounts: DataFrame, vendors: DataFrame,
                  with_path: bool = False) -> DataFrame:
    """Distinct voucher lines of known vendors with their account (same year) and vendor
    names and a formatted voucher number.  No account filter.  ``with_path`` adds the
    account's parent-child label as ``account_path``."""
    path = ["account_path"] if with_path else []
    if with_path:
        accounts = with_parent_account(accounts).withColumnRenamed("path_label", "account_path")
    chart = F.broadcast(accounts.select("year", "account_code", "account_name", *path)
                        .dropDuplicates(["year", "account_code"]))
    lines = distinct_lines(vouchers.filter(F.col("vendor_code").isNotNull()).select(
        "voucher_id", "sign", "number", "bill_date", "year", "memo", "account_code",
        "vendor_code", "debit", "credit"))
    v = vendors.select("vendor_code", "vendor_name")
    j = lines.join(chart, ["year", "account_code"]).join(v, "vendor_code")
    return j.select("voucher_id", voucher_number("sign", "number").alias("voucher_no"),
                    "bill_date", "memo", "account_code", "account_name", "vendor_code",
                    "vendor_name", "debit", "credit", *path)


def posting_amounts(vouchers: DataFrame, accounts: DataFrame, vendors: DataFrame) -> DataFrame:
    """The postings of :func:`payables_fact` with only what balances need, so that a sum
    over the whole history moves a few narrow columns and no memos."""
    chart = F.broadcast(accounts.select("year", "account_code", "account_name")
                        .dropDuplicates(["year", "account_code"]))
    lines = distinct_lines(vouchers.filter(F.col("vendor_code").isNotNull()).select(
        "voucher_id", "bill_date", "year", "account_code", "vendor_code", "debit", "credit"))
    return (lines.join(chart, ["year", "account_code"])
            .join(vendors.select("vendor_code"), "vendor_code", "left_semi")
            .select("voucher_id", "bill_date", "account_name", "vendor_code", "debit", "credit"))


def run_payables_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers)


def build_payables_mart(vouchers: DataFrame, accounts: DataFrame, vendors: DataFrame,
                        path: str) -> DataFrame:
    """Payables fact plus the vendor's terms code and name as stored; overwritten."""
    fact = payables_fact(vouchers, accounts, vendors)
    terms = vendors.select("vendor_code", "terms_code", "terms_name")
    return overwrite_mart(fact.join(terms, "vendor_code").select(*fact.columns,
                                                                 "terms_code", "terms_name"),
                          path)


def run_build_payables_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return build_payables_mart(t.gl_entries, t.ledger_accounts, t.suppliers,
                               mart_path(spark, "payables", source_dir))


LEDGER_COLUMNS = ["vendor_code", "vendor_name", "vendor_rank", "seq", "row_kind", "voucher_id",
                  "voucher_no", "bill_date", "memo", "account_code", "account_name", "debit",
                  "credit", "balance"]


def payables_ledger(fact: DataFrame, start: str | dt.date = "2019-01",
                    end: str | dt.date = "2019-03",
                    opening_account: str | None = LOCAL_CURRENCY_ACCOUNT,
                    distinct_amounts: bool = False,
                    history: DataFrame | None = None) -> DataFrame:
    """Per vendor with a posting in the period: an opening row (seq 0), its postings in
    date order with running balance (seq 1..n), and a subtotal row (seq n+1).

    The opening balance covers earlier rows on accounts named ``opening_account``
    (every account when ``None``); period rows are of any account.  Vendors are ranked
    by their first posting.  History is reduced to one opening figure per vendor
    before anything is sorted, so only the period's rows are ordered.  Every earlier
    posting counts; ``distinct_amounts=True`` merges postings equal in vendor and
    amounts (the legacy opening).  ``history`` gives the earlier postings without the wide
    columns (:func:`posting_amounts`); by default they are taken from ``fact``.
    """
    lo, hi = month_range(start, end)
    # The period's lines feed the running sums, the slice totals and the vendor ranking;
    # they are written once to the checkpoint folder so the scan, de-duplication and
    # joins run a single time, and the lineage of the later steps stays short.
    period = materialize(fact.filter((F.col("bill_date") >= lo) & (F.col("bill_date") < hi)))
    before = fact if history is None else history
    if opening_account is not None:
        before = before.filter(F.col("account_name") == F.lit(opening_account))
    opening = opening_balance(before, ["vendor_code"], lo,
                              distinct_amounts=distinct_amounts).drop("lines")
    firsts = period.groupBy("vendor_code").agg(
        F.first("vendor_name").alias("vendor_name"),
        F.min(F.struct("bill_date", "voucher_id")).alias("_first"),
        F.sum("debit").cast(MONEY).alias("_pdebit"),
        F.sum("credit").cast(MONEY).alias("_pcredit"),
        F.count(F.lit(1)).alias("_n"))
    firsts = (firsts.join(opening, "vendor_code", "left")
              .withColumn("opening", F.coalesce(F.col("opening"), zero_money())))
    # Ranking writes the per-vendor rows (opening included) to the checkpoint folder, so
    # the history scan behind the opening runs once although three sections use them.
    vendors = number_rows(firsts, [F.col("_first"), F.col("vendor_code")], "vendor_rank")
    posts = running_sum(period, ["vendor_code"], "bill_date", "voucher_id", {
        "_run": F.col("credit") - F.col("debit"), "_seq": F.lit(1)})
    posts = posts.join(vendors.select("vendor_code", "vendor_rank", "opening"), "vendor_code")
    path = [c for c in ("account_path",) if c in fact.columns]
    posting_rows = posts.select(
        "vendor_code", "vendor_name", "vendor_rank", F.col("_seq").cast("int").alias("seq"),
        "voucher_id", "voucher_no", "bill_date", "memo", "account_code", "account_name",
        "debit", "credit", (F.col("opening") + F.col("_run")).cast(MONEY).alias("balance"), *path)
    opening_rows = vendors.select(
        "vendor_code", "vendor_name", "vendor_rank", F.lit(0).alias("seq"),
        F.col("opening").alias("balance"))
    subtotal_rows = vendors.select(
        "vendor_code", "vendor_name", "vendor_rank", (F.col("_n") + 1).cast("int").alias("seq"),
        F.col("_pdebit").alias("debit"), F.col("_pcredit").alias("credit"),
        (F.col("opening") + F.col("_pcredit") - F.col("_pdebit")).cast(MONEY).alias("balance"))
    rows = stack_sections([("opening", opening_rows), ("posting", posting_rows),
                           ("subtotal", subtotal_rows)]).select(*LEDGER_COLUMNS, *path)
    return rows.withColumns({"direction": balance_direction("balance"),
                             "abs_balance": F.abs("balance").cast(MONEY)})


def run_payables_ledger(spark: SparkSession, source_dir: str, start: str = "2019-01",
                        end: str = "2019-03") -> DataFrame:
    t = SourceTables(spark, source_dir)
    fact = payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers)
    history = posting_amounts(t.gl_entries, t.ledger_accounts, t.suppliers)
    return payables_ledger(fact, start, end, history=history)


def run_payables_ledger_all_accounts(spark: SparkSession, source_dir: str,
                                     start: str = "2019-01", end: str = "2019-03") -> DataFrame:
    """Payables ledger whose opening balance covers every account of the vendor's
    earlier lines, not only the local-currency account (for reconciliation)."""
    t = SourceTables(spark, source_dir)
    fact = payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers)
    history = posting_amounts(t.gl_entries, t.ledger_accounts, t.suppliers)
    return payables_ledger(fact, start, end, opening_account=None, history=history)


def load_supplier_terms(lookup: DataFrame) -> DataFrame:
    """One current terms entry per trimmed vendor name (highest ``seq`` wins)."""
    return latest_lookup(lookup, "vendor_name", "terms_name", "seq")


def run_load_supplier_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the lookup; rows with an empty vendor name are set aside in a mart."""
    raw = SourceTables(spark, source_dir).supplier_terms
    overwrite_mart(rejected_lookup_rows(raw), mart_path(spark, "supplier_terms_rejected",
                                                        source_dir))
    return load_supplier_terms(raw)


def resolve_payment_terms(vendors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each vendor's payment-terms name and its source (agreement, lookup, existing, none)."""
    r = resolve_terms(vendors, load_supplier_terms(lookup))
    return r.select("vendor_code", F.col("resolved_terms_name").alias("terms_name"),
                    F.col("terms_source").alias("source"))


def run_resolve_payment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return resolve_payment_terms(t.suppliers, t.supplier_terms)


def payables_due_list(fact: DataFrame, vendors: DataFrame, lookup: DataFrame,
                      start: str | dt.date = "2019-01", end: str | dt.date = "2019-03",
                      as_of: dt.date = dt.date(2019, 4, 10)) -> DataFrame:
    """The period's payables postings with the vendor's resolved terms and the expected
    pay date (monthly settlement, never before the report month's pay run)."""
    lo, hi = month_range(start, end)
    report_month = parse_month(end)
    terms = resolve_payment_terms(vendors, lookup).select("vendor_code", "terms_name")
    rows = fact.filter((F.col("bill_date") >= lo) & (F.col("bill_date") < hi))
    j = rows.join(terms, "vendor_code", "left")
    due = due_date_monthly("bill_date", credit_days("terms_name"),
                           report_month.replace(day=15), as_of)
    return j.select("voucher_id", "vendor_code", "bill_date", "debit", "credit",
                    "terms_name", due.alias("due_date"))


def run_payables_due_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    fact = payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers)
    return payables_due_list(fact, t.suppliers, t.supplier_terms)


def vendor_opening_balance(vouchers: DataFrame, accounts: DataFrame,
                           cutoff: dt.date = dt.date(2019, 1, 1),
                           account_name: str = LOCAL_CURRENCY_ACCOUNT) -> DataFrame:
    """Credits minus debits per vendor before ``cutoff`` on accounts with the given
    name in the line's own year; every posting counts."""
    chart = F.broadcast(accounts.filter(F.col("account_name") == F.lit(account_name))
                        .select("year", "account_code").distinct())
    lines = distinct_lines(vouchers.filter(F.col("vendor_code").isNotNull()
                                           & (F.col("bill_date") < cutoff))
                           .select("voucher_id", "year", "account_code", "vendor_code",
                                   "debit", "credit"))
    lines = lines.join(chart, ["year", "account_code"], "left_semi")
    return lines.groupBy("vendor_code").agg(
        F.sum(F.col("credit") - F.col("debit")).cast(MONEY).alias("opening"),
        F.count(F.lit(1)).alias("lines"))


def run_vendor_opening_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return vendor_opening_balance(t.gl_entries, t.ledger_accounts)


def payables_lines(vouchers: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines of payables accounts (code prefix 2202) that carry a vendor."""
    rows = vouchers.filter(F.col("vendor_code").isNotNull()
                           & F.col("account_code").startswith(PAYABLES_PREFIX))
    return distinct_lines(rows.select("voucher_id", *cols))


def vendor_running_balance(vouchers: DataFrame) -> DataFrame:
    """Balance per vendor after each payables posting over the whole ledger."""
    lines = payables_lines(vouchers, "vendor_code", "bill_date", "debit", "credit")
    run = running_sum(lines, ["vendor_code"], "bill_date", "voucher_id",
                      {"balance": F.col("credit") - F.col("debit")})
    return run.select("voucher_id", "vendor_code", "bill_date",
                      F.col("balance").cast(MONEY).alias("balance"))


def run_vendor_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_running_balance(SourceTables(spark, source_dir).gl_entries)


def vendor_balance_rollforward(vouchers: DataFrame, end: str | dt.date = "2019-12"
                               ) -> DataFrame:
    """Monthly roll-forward per vendor from its first month to ``end``: opening (the
    previous closing), debits, credits and closing; months without lines included.

    Lines are reduced to vendor-months first; the window then runs over at most one
    row per calendar month of a vendor.
    """
    last = parse_month(end)
    lines = payables_lines(vouchers, "vendor_code", "bill_date", "debit", "credit")
    # One pass: each vendor's month sums folded into a map (at most one entry per
    # calendar month), then its months from the first to ``end`` exploded and looked up.
    monthly = lines.groupBy("vendor_code", month_start("bill_date").alias("month")).agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"))
    folded = (monthly.groupBy("vendor_code").agg(
        F.min("month").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("debit", "credit"))))
        .alias("_m"))
        .filter(F.col("_first") <= F.lit(last)))
    grid = folded.select("vendor_code", "_m", F.explode(F.sequence(
        F.col("_first"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = F.try_element_at(F.col("_m"), F.col("month"))
    dense = grid.select("vendor_code", "month",
                        F.coalesce(found.getField("debit"), zero_money()).alias("debit"),
                        F.coalesce(found.getField("credit"), zero_money()).alias("credit"))
    w = Window.partitionBy("vendor_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("credit") - F.col("debit")).over(w)
    out = dense.withColumn("closing", closing.cast(MONEY))
    return out.select("vendor_code", "month",
                      (F.col("closing") - F.col("credit") + F.col("debit")).cast(MONEY)
                      .alias("opening"), "debit", "credit", "closing")


def run_vendor_balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_balance_rollforward(SourceTables(spark, source_dir).gl_entries)


def vendors_by_total(vouchers: DataFrame, year: int = 2019) -> DataFrame:
    """Payables accounts ordered by their credit totals and, inside each, vendors by
    theirs; ``position`` numbers the rows in that order."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = vouchers.filter((F.col("bill_date") >= lo) & (F.col("bill_date") < hi))
    lines = payables_lines(rows, "account_code", "vendor_code", "credit")
    pairs = lines.groupBy("account_code", "vendor_code").agg(
        F.sum("credit").cast(MONEY).alias("vendor_total"))
    # There are few accounts and their totals pre-aggregate, so no task gets all vendors of
    # one account.
    totals = pairs.groupBy("account_code").agg(F.sum("vendor_total").cast(MONEY).alias("account_total"))
    pairs = pairs.join(totals, "account_code")
    ranked = number_rows(pairs, [
        F.col("account_total").desc(), F.col("account_code").asc(),
        F.col("vendor_total").desc(), F.col("vendor_code").asc()])
    return ranked.select("position", "account_code", "vendor_code", "account_total",
                         "vendor_total")


def run_vendors_by_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendors_by_total(SourceTables(spark, source_dir).gl_entries)


def run_sorted_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    vendors = SourceTables(spark, source_dir).suppliers.select("vendor_code", "vendor_name")
    ranked = number_rows(vendors, [F.col("vendor_name").asc(), F.col("vendor_code").asc()])
    return ranked.select("position", "vendor_code", "vendor_name")


def payables_aging(vouchers: DataFrame, as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """What is owed to each vendor at ``as_of``, by age.

    Payments settle the oldest invoices first, so a positive balance consists of the newest
    credits: the part up to an age is the smaller of the balance and the credits of that age.
    """
    age = F.date_diff(F.lit(as_of), "bill_date")
    lines = payables_lines(vouchers.where(F.col("bill_date") <= as_of), "bill_date", "vendor_code",
                           "debit", "credit")

    def credits(days: int) -> Column:
        return F.coalesce(F.sum(F.when((age <= days) & (F.col("credit") > 0), F.col("credit"))), zero_money())

    sums = lines.groupBy("vendor_code").agg(
        F.sum(F.col("credit") - F.col("debit")).cast(MONEY).alias("balance"),
        *[credits(days).alias(f"c{days}") for days in (30, 60, 90)])
    owed = F.greatest(F.col("balance"), zero_money())
    upto = {days: F.least(F.col(f"c{days}"), owed) for days in (30, 60, 90)}
    return sums.select("vendor_code", "balance", *[part.cast(MONEY).alias(name) for name, part in {
        "days_0_30": upto[30], "days_31_60": upto[60] - upto[30],
        "days_61_90": upto[90] - upto[60], "older": owed - upto[90]}.items()])


def run_payables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return payables_aging(SourceTables(spark, source_dir).gl_entries)


SHEET_LABELS = {"vendor_code": "供应商编码", "vendor_name": "供应商名称", "voucher_no": "凭证号",
                "bill_date": "制单日期", "memo": "摘要", "account_code": "科目编码",
                "account_name": "科目名称", "debit": "借方金额", "credit": "贷方金额",
                "direction": "方向", "abs_balance": "余额", "account_path": "-"}


def export_payables_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a payables ledger as one labelled CSV sheet in ledger order (replacing earlier
    exports) and return its rows.  Opening and subtotal rows show their label as memo."""
    columns = [c for c in ledger.columns if c != "account_path"]
    columns.insert(columns.index("account_name") + 1, "account_path")
    rows = materialize(ledger.select(*columns))
    memo = (F.when(F.col("row_kind") == "opening", OPENING_LABEL)
            .when(F.col("row_kind") == "subtotal", SUBTOTAL_LABEL).otherwise(F.col("memo")))
    sheet = labelled_sheet(rows.orderBy("vendor_rank", "seq").withColumn("memo", memo)
                           .select(*SHEET_LABELS), SHEET_LABELS)
    write_table(sheet, path, mode="overwrite", fmt="csv", options={
        "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"})
    return rows


def run_export_payables_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger of a quarter with the parent-child path of each posting's account, exported."""
    t = SourceTables(spark, source_dir)
    fact = payables_fact(t.gl_entries, t.ledger_accounts, t.suppliers, with_path=True)
    history = posting_amounts(t.gl_entries, t.ledger_accounts, t.suppliers)
    ledger = payables_ledger(fact, "2019-01", "2019-03", history=history)
    return export_payables_ledger(ledger, mart_path(spark, "payables_ledger_sheet", source_dir))
