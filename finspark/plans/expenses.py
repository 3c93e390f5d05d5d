"""Expense matrices: credits booked per account by department-month or by person.

A cell is the sum of **credits** of distinct voucher lines; debits are ignored.  The
fact rows are filtered and aggregated first; densifying the grid and adding margins
run on the aggregated cells (accounts x months or accounts x people).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.config import ACCOUNT_CLASSES
from finspark.functions.dates import month_range, month_start, months_between
from finspark.functions.money import zero_money
from finspark.operators.aggregates import crosstab, grouping_sets, money_sum, with_margins
from finspark.operators.joins import densify, leaf_accounts, row_axis
from finspark.operators.ordering import materialize
from finspark.plans.common import distinct_lines
from finspark.schemas import MONEY
from finspark.sources.tables import SourceTables



def _lines_in(vouchers: DataFrame, start, end, *cols: str) -> DataFrame:
    lo, hi = month_range(start, end)
    rows = vouchers.filter((F.col("bill_date") >= F.lit(lo)) & (F.col("bill_date") < F.lit(hi)))
    return rows.select("voucher_id", *cols)


def department_cost(vouchers: DataFrame, accounts: DataFrame, dept: str = "K",
                    start: str | dt.date = "2018-01", end: str | dt.date = "2018-06") -> DataFrame:
    """Account x month credit matrix of one department, with account, month and grand
    totals (``row_kind``: cell, account_total, month_total, grand_total).

    Accounts are the department-tracked accounts of the start year's chart that have
    a line in range; every month of the range is a column.  Empty when nothing
    qualifies.
    """
    lo, _ = month_range(start, end)
    months = months_between(start, end)
    chart = F.broadcast(accounts.filter((F.col("year") == lo.year) & F.col("by_dept"))
                        .select("account_code", "account_name")
                        .dropDuplicates(["account_code"]))
    lines = _lines_in(vouchers.filter(F.col("dept_code") == F.lit(dept)), start, end,
                      "account_code", "bill_date", "credit")
    lines = distinct_lines(lines).join(chart.select("account_code"), "account_code",
                                       "left_semi")
    cells = lines.groupBy("account_code", month_start("bill_date").alias("month")).agg(
        money_sum("credit").alias("credit"))
    dense = densify(cells, chart, months, ["account_code"], "month", {"credit": zero_money()},
                    only_present=True)
    out = with_margins(dense, ["account_code"], "month", "credit",
                       kinds={"row_total": "account_total", "column_total": "month_total"},
                       row_attrs=["account_name"])
    return out.select("row_kind", "account_code", "account_name", "month", "credit")


def department_cost_by_name(vouchers: DataFrame, accounts: DataFrame, dept: str = "K",
                            start: str | dt.date = "2018-01",
                            end: str | dt.date = "2018-06") -> DataFrame:
    """Name x month credit matrix of one department, listing every department-tracked
    name of the start year's chart (used or not), with a month total row only.

    A line counts for a name through the chart row of the line's own year.
    """
    lo, _ = month_range(start, end)
    months = months_between(start, end)
    tracked = accounts.filter(F.col("by_dept"))
    names = tracked.filter(F.col("year") == lo.year).select("account_name").distinct()
    chart = F.broadcast(tracked.select("year", "account_code", "account_name"))
    lines = _lines_in(vouchers.filter(F.col("dept_code") == F.lit(dept)), start, end,
                      "year", "account_code", "bill_date", "credit")
    lines = distinct_lines(lines).join(chart, ["year", "account_code"])
    cells = lines.groupBy("account_name", month_start("bill_date").alias("month")).agg(
        money_sum("credit").alias("credit"))
    dense = densify(cells, names, months, ["account_name"], "month", {"credit": zero_money()})
    out = grouping_sets(dense, {"cell": ["account_name", "month"], "month_total": ["month"]},
                        ["account_name", "month"],
                        [F.sum("credit").cast(MONEY).alias("credit")])
    return out.select("row_kind", "account_name", "month", "credit")


def person_cost(vouchers: DataFrame, accounts: DataFrame, staff: DataFrame,
                start: str | dt.date = "2018-01", end: str | dt.date = "2018-06",
                dept: str | None = None, person: str | None = None) -> DataFrame:
    """Account x person credit matrix with margins.

    A line counts only when booked to the person's own department.  People are keyed
    by code, so namesakes stay separate.  Optional department and person filters
    narrow the people listed.  Empty when nothing qualifies.
    """
    lo, _ = month_range(start, end)
    people = staff.filter(F.col("dept_code").isNotNull())
    if dept is not None:
        people = people.filter(F.col("dept_code") == F.lit(dept))
    if person is not None:
        people = people.filter(F.col("person_code") == F.lit(person))
    people = F.broadcast(people.select("person_code", "person_name", "dept_code"))
    chart = F.broadcast(accounts.filter((F.col("year") == lo.year) & F.col("by_person"))
                        .select("account_code", "account_name")
                        .dropDuplicates(["account_code"]))
    lines = _lines_in(vouchers, start, end, "account_code", "person_code", "dept_code",
                      "credit")
    lines = (distinct_lines(lines)
             .join(chart.select("account_code"), "account_code", "left_semi")
             .join(people.select("person_code", "dept_code"), ["person_code", "dept_code"],
                   "left_semi"))
    cells = lines.groupBy("account_code", "person_code").agg(
        money_sum("credit").alias("credit"))
    shown = chart.join(cells.select("account_code").distinct(), "account_code", "left_semi")
    dense = densify(cells, shown, people, ["account_code"], "person_code", {"credit": zero_money()})
    all_cols = ["account_code", "account_name", "person_code", "person_name", "dept_code"]
    # Totals come from the booked cells; people without any get 0 once an account is shown.
    total = F.sum("credit").cast(MONEY).alias("credit")
    by_person = (people.where(F.size(row_axis(shown)) > 0)
                 .join(cells.groupBy("person_code").agg(total), "person_code", "left")
                 .withColumn("credit", F.coalesce("credit", zero_money())))
    parts = {"cell": dense,
             "account_total": cells.groupBy("account_code").agg(total).join(chart, "account_code"),
             "person_total": by_person,
             "grand_total": cells.agg(total).where("credit is not null")}
    return stack_kinds(parts, [*all_cols, "credit"])


def person_cost_by_name(vouchers: DataFrame, accounts: DataFrame, staff: DataFrame,
                        start: str | dt.date = "2018-01", end: str | dt.date = "2018-06",
                        classes: tuple[str, ...] = (ACCOUNT_CLASSES[0], ACCOUNT_CLASSES[1],
                                                    ACCOUNT_CLASSES[5])) -> DataFrame:
    """Leaf-account name x person credit matrix for asset, liability and profit-and-loss
    accounts, matching on the person alone (any department), with person totals."""
    lo, _ = month_range(start, end)
    eligible = accounts.filter(F.col("by_person") & F.col("is_leaf")
                               & F.col("account_class").isin(*classes))
    names = eligible.filter(F.col("year") == lo.year).select("account_name").distinct()
    chart = F.broadcast(eligible.select("year", "account_code", "account_name"))
    people = F.broadcast(staff.select("person_code"))
    lines = _lines_in(vouchers, start, end, "year", "account_code", "person_code", "credit")
    lines = (distinct_lines(lines).join(chart, ["year", "account_code"])
             .join(people, "person_code", "left_semi"))
    cells = lines.groupBy("account_name", "person_code").agg(
        money_sum("credit").alias("credit"))
    dense = densify(cells, names, people, ["account_name"], "person_code", {"credit": zero_money()})
    by_person = (people.where(F.size(row_axis(names)) > 0)
                 .join(cells.join(names, "account_name", "left_semi").groupBy("person_code")
                       .agg(F.sum("credit").cast(MONEY).alias("credit")), "person_code", "left")
                 .withColumn("credit", F.coalesce("credit", zero_money())))
    return stack_kinds({"cell": dense, "person_total": by_person},
                       ["account_name", "person_code", "credit"])


def stack_kinds(parts: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Sections of a report one after the other, each under its ``row_kind``; columns that a
    section lacks are null."""
    labelled = [df.withColumn("row_kind", F.lit(kind)) for kind, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled).select("row_kind", *columns)


def person_cost_by_leaf(vouchers: DataFrame, accounts: DataFrame, staff: DataFrame,
                        **kw) -> DataFrame:
    """Person matrix by leaf account name, with leaves derived from the code tree (no
    other account of the year has them as parent) instead of the stored flag."""
    leaves = leaf_accounts(accounts).withColumn("is_leaf", F.lit(True))
    return person_cost_by_name(vouchers, leaves, staff, **kw)


def account_month_grid(vouchers: DataFrame, accounts: DataFrame, year: int = 2019) -> DataFrame:
    """Dense account x month credit grid of one year's department-tracked accounts.

    Every tracked account has a row for every month, zero where nothing was booked;
    all departments count.
    """
    chart = F.broadcast(accounts.filter((F.col("year") == year) & F.col("by_dept"))
                        .select("account_code").distinct())
    lines = _lines_in(vouchers, dt.date(year, 1, 1), dt.date(year, 12, 1),
                      "account_code", "bill_date", "credit")
    lines = distinct_lines(lines).join(chart, "account_code", "left_semi")
    cells = lines.groupBy("account_code", month_start("bill_date").alias("month")).agg(
        money_sum("credit").alias("credit"), F.count(F.lit(1)).alias("lines"))
    months = months_between(dt.date(year, 1, 1), dt.date(year, 12, 1))
    dense = densify(cells, chart, months, ["account_code"], "month",
                    {"credit": zero_money(), "lines": F.lit(0).cast("long")})
    return dense.select("account_code", "month", "credit", "lines")


def credit_crosstab(vouchers: DataFrame, year: int = 2019) -> DataFrame:
    """One row per account with a line in ``year``; columns ``m01``..``m12`` of credits.

    The twelve columns are fixed, so the width never depends on the data.
    """
    lines = _lines_in(vouchers, dt.date(year, 1, 1), dt.date(year, 12, 1),
                      "account_code", "bill_date", "credit")
    lines = distinct_lines(lines)
    month = F.month("bill_date")
    return lines.groupBy("account_code").agg(*[
        F.coalesce(F.sum(F.when(month == m, F.col("credit"))), zero_money()).cast(MONEY)
        .alias(f"m{m:02d}") for m in range(1, 13)])


def matrix_margins(vouchers: DataFrame, accounts: DataFrame, year: int = 2019) -> DataFrame:
    """Credits by department and account class with department, class and grand totals.

    A null department is an ordinary group; total rows are told apart by grouping id.
    The grand total is always present (0 when no line qualifies).
    """
    chart = F.broadcast(accounts.select("year", "account_code", "account_class")
                        .dropDuplicates(["year", "account_code"]))
    lines = _lines_in(vouchers, dt.date(year, 1, 1), dt.date(year, 12, 1),
                      "year", "account_code", "dept_code", "credit")
    lines = distinct_lines(lines).join(chart, ["year", "account_code"])
    cells = lines.groupBy("dept_code", "account_class").agg(money_sum("credit").alias("credit"))
    # One zero row, flagged as not real, guarantees the grand total on empty input; any
    # other group formed by it alone is dropped.  The cells are read once.
    zero = cells.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("dept_code"),
        F.lit(None).cast("string").alias("account_class"),
        zero_money().alias("credit"), F.lit(False).alias("_real"))
    marked = cells.withColumn("_real", F.lit(True)).unionByName(zero)
    parts = grouping_sets(marked, {"cell": ["dept_code", "account_class"],
                                   "dept_total": ["dept_code"],
                                   "class_total": ["account_class"],
                                   "grand_total": []},
                          ["dept_code", "account_class"],
                          [F.sum("credit").cast(MONEY).alias("credit"),
                           F.max("_real").alias("_real")])
    kept = parts.filter(F.col("_real") | (F.col("row_kind") == F.lit("grand_total")))
    return kept.select("row_kind", "dept_code", "account_class", "credit")


def department_cost_wide(matrix: DataFrame, months: list[dt.date]) -> DataFrame:
    """The department matrix as displayed: one row per account plus a total row, one
    column per month (``yyyy-MM``) and a ``total`` column.

    The month columns are the report's months, fixed before the pivot, so the width
    never depends on the data.
    """
    names = [m.strftime("%Y-%m") for m in months] + ["total"]
    rows = matrix.select(
        F.when(F.col("account_code").isNull(), F.lit("total")).otherwise(F.lit("account"))
        .alias("row_kind"), "account_code", "account_name",
        F.when(F.col("month").isNull(), F.lit("total"))
        .otherwise(F.date_format("month", "yyyy-MM")).alias("column"), "credit")
    return crosstab(rows, ["row_kind", "account_code", "account_name"], "column", names,
                    F.first("credit"), names=names)


# ---------------------------------------------------------------- jobs


def run_department_cost(spark: SparkSession, source_dir: str, dept: str = "K",
                        start: str = "2018-01", end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return department_cost(t.gl_entries, t.ledger_accounts, dept, start, end)


def run_department_cost_wide(spark: SparkSession, source_dir: str, dept: str = "K",
                            start: str = "2018-01", end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    matrix = department_cost(t.gl_entries, t.ledger_accounts, dept, start, end)
    return department_cost_wide(matrix, months_between(start, end))


def run_department_cost_by_name(spark: SparkSession, source_dir: str, dept: str = "K",
                                start: str = "2018-01", end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return department_cost_by_name(t.gl_entries, t.ledger_accounts, dept, start, end)


def run_person_cost(spark: SparkSession, source_dir: str, start: str = "2018-01",
                    end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return person_cost(t.gl_entries, t.ledger_accounts, t.staff, start, end)


def run_person_cost_by_department(spark: SparkSession, source_dir: str, dept: str = "K",
                                  start: str = "2018-01", end: str = "2018-06") -> DataFrame:
    """Person matrix narrowed to one department's people."""
    t = SourceTables(spark, source_dir)
    return person_cost(t.gl_entries, t.ledger_accounts, t.staff, start, end, dept=dept)


def run_person_cost_by_name(spark: SparkSession, source_dir: str, start: str = "2018-01",
                            end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return person_cost_by_name(t.gl_entries, t.ledger_accounts, t.staff, start, end)


def run_person_cost_by_leaf(spark: SparkSession, source_dir: str, start: str = "2018-01",
                            end: str = "2018-06") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return person_cost_by_leaf(t.gl_entries, t.ledger_accounts, t.staff, start=start, end=end)


def run_account_month_grid(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return account_month_grid(t.gl_entries, t.ledger_accounts, year)


def run_credit_crosstab(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    return credit_crosstab(SourceTables(spark, source_dir).gl_entries, year)


def run_matrix_margins(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return matrix_margins(t.gl_entries, t.ledger_accounts, year)


def department_expense_pack(vouchers: DataFrame, accounts: DataFrame, departments: DataFrame,
                            start: str | dt.date = "2018-01", end: str | dt.date = "2018-06") -> DataFrame:
    """The matrix of :func:`department_cost` for every department without others below it, in
    one pass over the ledger, with department names.

    Accounts that total 0 are left out with their cells, and so are a department's totals
    when they come to 0.  Month totals still include accounts that were left out.
    """
    lo, _ = month_range(start, end)
    chart = F.broadcast(accounts.where((F.col("year") == lo.year) & F.col("by_dept"))
                        .select("account_code", "account_name").dropDuplicates(["account_code"]))
    leaves = F.broadcast(departments.where("is_leaf").select("dept_code", "dept_name"))
    lines = distinct_lines(_lines_in(vouchers, start, end, "dept_code", "account_code", "bill_date", "credit"))
    # Few rows (departments x accounts x months) that feed every section.
    cells = materialize(lines.join(chart, "account_code").join(leaves, "dept_code")
                        .groupBy("dept_code", "dept_name", "account_code", "account_name",
                                 month_start("bill_date").alias("month")).agg(money_sum("credit").alias("credit")))
    months = F.explode(F.array(*[F.lit(m) for m in months_between(start, end)]))
    total = F.sum("credit").cast(MONEY).alias("credit")
    department, account = ["dept_code", "dept_name"], ["account_code", "account_name"]
    account_totals = cells.groupBy(*department, *account).agg(total).where("credit != 0")
    grand_totals = cells.groupBy(*department).agg(total).where("credit != 0")

    def monthly(shown: DataFrame, keys: list[str]) -> DataFrame:
        booked = cells.groupBy(*keys, "month").agg(total)
        return (shown.drop("credit").withColumn("month", months).join(booked, [*keys, "month"], "left")
                .withColumn("credit", F.coalesce("credit", zero_money())))

    return stack_kinds({"cell": monthly(account_totals, ["dept_code", "account_code"]),
                        "account_total": account_totals, "month_total": monthly(grand_totals, ["dept_code"]),
                        "grand_total": grand_totals}, [*department, *account, "month", "credit"]).select(
        *department, "row_kind", *account, "month", "credit")


def run_department_expense_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return department_expense_pack(t.gl_entries, t.ledger_accounts, t.departments)
