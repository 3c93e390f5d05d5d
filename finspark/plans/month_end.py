"""Month end: reports from a prepared ledger, and balances kept from month to month.

A *prepared ledger* holds every voucher line once, partitioned by month.  Reports read it
without de-duplicating, and a report on one month reads one partition.

A *ledger store* is a prepared ledger that grows with every arriving extract, together with

* ``movements``: amounts per vendor, account and month, rebuilt for the months that lines
  arrived in;
* ``balances``: one snapshot per month end, rewritten from the first of those months on.

The report on a quarter then needs the quarter's lines and the snapshot before it, however long
the history is.  Every step replaces whole partitions from what the ledger holds, so it can be
run again after a failure at any point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import LOCAL_CURRENCY_ACCOUNT
from finspark.functions.dates import month_range, month_start, next_month, parse_month
from finspark.functions.money import zero_money
from finspark.operators.aggregates import money_sum
from finspark.operators.joins import account_ancestry
from finspark.plans.accounts import trial_balance
from finspark.plans.common import mark_distinct
from finspark.plans.expenses import department_expense_pack
from finspark.plans.ledger import VOUCHER_COLUMNS, sync_vouchers
from finspark.plans.payables import PAYABLES_PREFIX, payables_fact, payables_ledger, posting_amounts
from finspark.schemas import MONEY, SCHEMAS
from finspark.sources.sinks import mart_path, overwrite_mart
from finspark.sources.tables import SourceTables
from finspark.streaming.vouchers import read_if_present, voucher_upsert

#: Lines keyed up to this day of the next month are in the books when a month is closed.
CLOSE_DAY = 10


# ---------------------------------------------------------------- closing a month


def month_end_close(vouchers: DataFrame, accounts: DataFrame, departments: DataFrame, vendors: DataFrame,
                    month: str | dt.date, path: str) -> DataFrame:
    """Write the prepared ledger and the month's trial balance, department expenses and payables
    ledger below ``path``, replacing an earlier run, and return their control totals.

    One row per report and one for the ledger: ``report_rows`` written, and the month's ``debit``
    and ``credit``.  Ledger and trial balance must agree.
    """
    lo, _ = month_range(month, month)
    ledger = mark_distinct(sync_vouchers(vouchers, f"{path}/ledger"))
    lines = ledger.where(F.col("month") == lo)
    history = posting_amounts(ledger.where(F.col("month") < lo), accounts, vendors)
    reports = {
        "trial_balance": trial_balance(ledger, accounts, lo),
        "expenses": department_expense_pack(lines, accounts, departments, lo, lo),
        "payables": payables_ledger(payables_fact(lines, accounts, vendors), lo, lo, history=history)}
    written = {name: overwrite_mart(report, f"{path}/{name}") for name, report in reports.items()}

    below = (account_ancestry(accounts.where(F.col("year") == lo.year)).where("account_code != ancestor_code")
             .select("account_code").distinct())
    balance = written["trial_balance"].join(F.broadcast(below.withColumn("below", F.lit(True))), "account_code", "left")
    counted = {"ledger": (ledger, F.col("month") == lo, "debit"),
               "trial_balance": (balance, F.col("below").isNull(), "debit"),
               "expenses": (written["expenses"], F.col("row_kind") == "grand_total", None),
               "payables": (written["payables"], F.col("row_kind") == "subtotal", "debit")}

    def total(rows: DataFrame, wanted, debit: str | None, name: str) -> DataFrame:
        def amount(column):
            return F.coalesce(money_sum(F.when(wanted, F.col(column))), zero_money())
        return rows.agg(F.count("*").alias("report_rows"), (amount(debit) if debit else F.lit(None).cast(MONEY)).alias("debit"),
                        amount("credit").alias("credit")).select(F.lit(name).alias("report"), "report_rows", "debit", "credit")

    found = None
    for name, parts in counted.items():
        row = total(*parts, name)
        found = row if found is None else found.unionByName(row)
    return found


def run_month_end_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close June 2019."""
    t = SourceTables(spark, source_dir)
    return month_end_close(t.gl_entries, t.ledger_accounts, t.departments, t.suppliers, "2019-06",
                           mart_path(spark, "month_end_close", source_dir))


# ---------------------------------------------------------------- balances kept up to date


MOVEMENTS = "vendor_code string, account_code string, year int, known date, amount decimal(19,4), month date"
BALANCES = "vendor_code string, account_code string, year int, closing decimal(19,4), at_close decimal(19,4), month date"


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """All lines of a ledger store, each once."""
    schema = T.StructType([*SCHEMAS["gl_entries"].fields, T.StructField("month", T.DateType())])
    return mark_distinct(spark.read.schema(schema).parquet(f"{store}/ledger"))


def stored_balances(spark: SparkSession, store: str) -> DataFrame:
    """Month-end balances per vendor, account and ledger year (``year``): ``closing`` over all lines of the month and
    before, ``at_close`` over those in the books when the month was closed."""
    return spark.read.schema(BALANCES).parquet(f"{store}/balances")


def replace_months(rows: DataFrame, path: str) -> None:
    """Replace the month partitions that occur in ``rows`` and leave the others."""
    (rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def monthly_movements(lines: DataFrame) -> DataFrame:
    """Vendor lines added up per vendor, account, month, and first month whose closing they
    were known at (``known``)."""
    known = F.greatest("month", month_start(F.date_sub(F.to_date("entered_at"), CLOSE_DAY)))
    return (lines.where("vendor_code is not null").groupBy("vendor_code", "account_code", "year", "month", known.alias("known"))
            .agg(money_sum(F.col("credit") - F.col("debit")).alias("amount"))
            .select("vendor_code", "account_code", "year", "known", "amount", "month"))


def month_end_snapshots(movements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Balances at every month end from ``first`` to ``last``, months without lines included."""
    keys = ["vendor_code", "account_code", "year"]
    moved = (movements.select(*keys, "month", F.col("amount").alias("closing"), zero_money().alias("at_close"))
             .unionByName(movements.select(*keys, F.col("known").alias("month"), zero_money().alias("closing"), F.col("amount").alias("at_close")))
             .groupBy(*keys, "month").agg(money_sum("closing").alias("closing"), money_sum("at_close").alias("at_close")))
    # A key has one row per calendar month at most; each stands until the next one.
    run = "over (partition by vendor_code, account_code, year order by month"
    standing = moved.selectExpr(*keys, "month as since", f"lead(month) {run}) as next",
                                *[f"cast(sum({c}) {run} rows unbounded preceding) as decimal(19,4)) as {c}" for c in ("closing", "at_close")])
    begin = F.greatest("since", F.lit(first))
    end = F.least(F.coalesce(F.add_months("next", -1), F.lit(last)), F.lit(last))
    return (standing.withColumn("begin", begin).withColumn("end", end).where("begin <= end")
            .select(*keys, "closing", "at_close", F.explode(F.expr("sequence(begin, end, interval 1 month)")).alias("month")))


def record_lines(arrived: DataFrame, store: str, last: str | dt.date) -> None:
    """Add arriving voucher lines to a ledger store and bring its balances up to date, through
    the month ``last``.

    Lines may arrive in any order and portions and belong to old months.  One that arrives again changes
    nothing.
    """
    spark, last = arrived.sparkSession, parse_month(last)
    # The calendar bounds the list of months.
    months = sorted(r[0] for r in arrived.select(month_start("bill_date")).distinct().collect())
    voucher_upsert(f"{store}/ledger")(arrived.select(*VOUCHER_COLUMNS), 0)
    lines = stored_lines(spark, store)
    replace_months(monthly_movements(lines.where(F.col("month").isin(months))), f"{store}/movements")
    stored = read_if_present(spark, f"{store}/balances")
    latest = stored and stored.agg(F.max("month")).first()[0]
    first = min([*months, next_month(latest) if latest else last])
    movements = spark.read.schema(MOVEMENTS).parquet(f"{store}/movements")
    replace_months(month_end_snapshots(movements, first, last), f"{store}/balances")


def month_end_balances(balances: DataFrame) -> DataFrame:
    """Payables balances per vendor, account and month end, and what changed after the closing."""
    found = (balances.where(F.col("account_code").startswith(PAYABLES_PREFIX)).groupBy("vendor_code", "account_code", "month")
             .agg(money_sum("closing").alias("closing"), money_sum("at_close").alias("at_close")))
    return found.withColumn("late_change", (F.col("closing") - F.col("at_close")).cast(MONEY))


def run_month_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record the ledger extract and return the payables balances up to December 2019."""
    store = mart_path(spark, "ledger_store", source_dir)
    record_lines(SourceTables(spark, source_dir).gl_entries, store, "2019-12")
    return month_end_balances(stored_balances(spark, store))


def payables_ledger_from_store(spark: SparkSession, store: str, accounts: DataFrame, vendors: DataFrame,
                               start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The payables ledger of a period from its own lines and the snapshot before it."""
    lo, hi = month_range(start, end)
    lines = stored_lines(spark, store).where((F.col("month") >= lo) & (F.col("month") < hi))
    eve = lo - dt.timedelta(days=1)
    chart = F.broadcast(accounts.where(F.col("account_name") == LOCAL_CURRENCY_ACCOUNT)
                        .select("year", "account_code", "account_name").distinct())
    opening = stored_balances(spark, store).where(F.col("month") == eve.replace(day=1)).join(chart, ["year", "account_code"])
    history = opening.select("vendor_code", "account_name", F.lit(eve).alias("bill_date"),
                             zero_money().alias("debit"), F.col("closing").alias("credit"))
    return payables_ledger(payables_fact(lines, accounts, vendors), start, end, history=history)


def run_payables_ledger_from_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first quarter of 2019, after recording the ledger extract."""
    t, store = SourceTables(spark, source_dir), mart_path(spark, "ledger_store", source_dir)
    record_lines(t.gl_entries, store, "2019-12")
    return payables_ledger_from_store(spark, store, t.ledger_accounts, t.suppliers, "2019-01", "2019-03")
