"""Chart-of-accounts queries: tracked accounts, parents, leaves and ancestry.

The chart is one row per year and account code; the tree is implicit in the codes
(4 digits at level 1, then 2 more per level).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.functions.dates import month_range
from finspark.functions.money import zero_money
from finspark.operators.filters import select_accounts
from finspark.operators.joins import account_ancestry, leaf_accounts, with_parent_account
from finspark.plans.common import distinct_lines
from finspark.schemas import MONEY
from finspark.sources.tables import SourceTables


def tracked_accounts(accounts: DataFrame, years: Iterable[int] = (2018, 2019),
                     flag: str = "by_dept", classes: Iterable[str] = ("损益", "成本")
                     ) -> DataFrame:
    """Accounts of the given years tracked by department (or person) in given classes."""
    return select_accounts(accounts, years, flag, classes).select(
        "year", "account_code", "account_name", "account_class")


def account_parents(accounts: DataFrame) -> DataFrame:
    """Each account with its parent code and name of the same year and a
    ``parent-child`` label (null when the parent is missing)."""
    return with_parent_account(accounts).select(
        "year", "account_code", "parent_code", "parent_name", "path_label")


def run_tracked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracked_accounts(SourceTables(spark, source_dir).ledger_accounts)


def run_account_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_parents(SourceTables(spark, source_dir).ledger_accounts)


def run_leaf_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaf_accounts(SourceTables(spark, source_dir).ledger_accounts).select(
        "year", "account_code")


def run_account_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_ancestry(SourceTables(spark, source_dir).ledger_accounts)


def trial_balance(vouchers: DataFrame, accounts: DataFrame, month: str | dt.date = "2019-06") -> DataFrame:
    """Opening, debit, credit and closing of one month for every account of that year's chart,
    parent accounts including those below them.

    Balances are debits minus credits and run on through year ends.  Lines on accounts that
    the chart lacks form one more row with null account fields, if there are any.
    """
    lo, hi = month_range(month, month)
    chart = accounts.where(F.col("year") == lo.year)
    lines = distinct_lines(vouchers.where(F.col("bill_date") < hi)
                           .select("voucher_id", "bill_date", "account_code", "debit", "credit"))
    before = F.col("bill_date") < lo
    sums = lines.groupBy("account_code").agg(
        F.sum(F.when(before, F.col("debit") - F.col("credit"))).alias("opening"),
        F.sum(F.when(~before, F.col("debit"))).alias("debit"),
        F.sum(F.when(~before, F.col("credit"))).alias("credit"))
    # An account counts for itself and for every account above it.
    own = chart.select("account_code", F.col("account_code").alias("total_code")).distinct()
    above = account_ancestry(chart).select("account_code", F.col("ancestor_code").alias("total_code"))
    reach = own.unionByName(above).distinct()
    totals = sums.join(reach, "account_code", "left").groupBy("total_code").agg(
        *[F.sum(c).alias(c) for c in ("opening", "debit", "credit")])
    named = chart.select(F.col("account_code").alias("total_code"), "account_name", "level").distinct()
    rows = named.join(totals.where("total_code is not null"), "total_code", "left").unionByName(
        totals.where("total_code is null"), allowMissingColumns=True)
    money = {c: F.coalesce(c, zero_money()).cast(MONEY) for c in ("opening", "debit", "credit")}
    return (rows.withColumns(money)
            .withColumn("closing", (F.col("opening") + F.col("debit") - F.col("credit")).cast(MONEY))
            .select(F.col("total_code").alias("account_code"), "account_name", "level",
                    "opening", "debit", "credit", "closing"))


def run_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return trial_balance(t.gl_entries, t.ledger_accounts)
