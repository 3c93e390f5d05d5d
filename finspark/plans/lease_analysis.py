"""Leases seen from treasury: who pays late, what is still to come, what a device earns, which
day a payment belongs to, and each contract as one document."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.config import PAID_STATE, UNSET_EPOCH_MS
from finspark.functions.dates import epoch_ms_to_date, epoch_ms_to_zone_date
from finspark.functions.money import zero_money
from finspark.operators.aggregates import device_cost, money_sum
from finspark.operators.custom import WeightedQuantiles, measure_groups
from finspark.plans.leases import active_devices, instalment_lists
from finspark.schemas import MONEY
from finspark.sources.sinks import mart_path
from finspark.sources.tables import SourceTables


def payment_delay_by_payer(instalments: DataFrame) -> DataFrame:
    """Days from invoice to payment that cover half and nine tenths of what each payer was
    invoiced, over paid instalments with both dates; negative when paid before."""
    delay = F.date_diff(epoch_ms_to_date("paid_ms"), epoch_ms_to_date("invoiced_ms"))
    rows = instalments.where((F.col("state") == PAID_STATE) & (F.col("invoiced") > 0)).select("payer_id", "invoiced", delay.alias("days"))
    shares = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    return measure_groups(rows.where("days is not null"), ["payer_id"],
                          WeightedQuantiles("days", "invoiced", shares, rows="instalments", total="invoiced"))


def run_payment_delay_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_delay_by_payer(SourceTables(spark, source_dir).instalments)


def months_between_instalments() -> Column:
    """Months from one instalment of a lease to the next, at least 1."""
    return F.greatest(F.floor(F.col("term_months") / F.col("periods")), F.lit(1)).cast("int")


def future_rents(leases: DataFrame, as_of: dt.date) -> DataFrame:
    """Rent that falls due after ``as_of``, per agent and year, whatever has been invoiced or
    paid.  Due dates are clamped to the end of short months."""
    devices = (active_devices(leases).where("periods > 0").withColumn("start_date", epoch_ms_to_date("start_ms")).where("start_date is not null")
               .select("agent_id", "contract_id", "serial", "start_date", "amount", months_between_instalments().alias("step"),
                       F.explode(F.sequence(F.lit(0), F.col("periods") - 1)).alias("k")))
    due = devices.withColumn("due", F.add_months("start_date", F.col("k") * F.col("step"))).where(F.col("due") > as_of)
    # A lease has few instalments a year: added up per device first, so devices are counted without a distinct.
    yearly = due.groupBy("agent_id", "contract_id", "serial", F.year("due").alias("due_year")).agg(F.count("*").alias("instalments"), F.sum("amount").alias("rent"))
    return yearly.groupBy("agent_id", "due_year").agg(
        F.count("*").alias("devices"), F.sum("instalments").alias("instalments"), money_sum("rent").alias("rent"))


def run_future_rents(spark: SparkSession, source_dir: str) -> DataFrame:
    return future_rents(SourceTables(spark, source_dir).device_leases, dt.date(2019, 12, 31))


def growth_for(ratio: Column, terms: Column) -> Column:
    """The x above 0 with ``1 + x + ... + x^(terms - 1) = ratio``, for a ratio above 1 and two
    terms or more: the sum grows with x, so x is found by halving an interval of its logarithm."""
    def total(log: Column) -> Column:
        return F.when(log == 0, terms.cast("double")).otherwise(F.expm1(log * terms) / F.expm1(log))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        below = total(middle) < ratio
        return F.struct(F.when(below, middle).otherwise(bounds["low"]).alias("low"), F.when(below, bounds["high"]).otherwise(middle).alias("high"))

    bounds = F.struct(F.log((ratio - 1) / ratio).alias("low"), (F.log(ratio) / (terms - 1)).alias("high"))
    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(60)), bounds, halve, lambda x: (x["low"] + x["high"]) / 2))


def lease_yield(leases: DataFrame, stock_txns: DataFrame) -> DataFrame:
    """Per leased device the monthly factor at which its rents are worth its cost: 1.02 means 2 %
    a month.  Null without a cost, and where no factor or more than one fits."""
    costs = device_cost(stock_txns).select("model", "serial", F.col("avg_cost").alias("device_cost"))
    rows = active_devices(leases).join(costs, ["model", "serial"], "left")
    cost, amount = F.col("device_cost").cast("double"), F.col("amount").cast("double")
    one_fits = (F.col("periods") > 1) & (F.col("amount") != 0) & (F.signum(cost) == F.signum(amount)) & (F.abs("device_cost") > F.abs("amount"))
    factor = F.when(one_fits, F.pow(growth_for(cost / amount, F.col("periods")), -1 / months_between_instalments()))
    return rows.select("contract_id", "serial", "device_cost", (F.col("amount") * F.col("periods")).cast(MONEY).alias("rent"), factor.alias("monthly_factor"))


def run_lease_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_yield(t.device_leases, t.stock_txns)


def cash_cutoff(instalments: DataFrame, branch: str, head_office: str) -> DataFrame:
    """Payments per calendar day in two time zones, and how far the head office's books are
    ahead of the branch's after each day."""
    paid = instalments.where((F.col("state") == PAID_STATE) & F.col("received").isNotNull() & (F.col("paid_ms") > UNSET_EPOCH_MS))
    days = [epoch_ms_to_zone_date("paid_ms", zone) for zone in (branch, head_office)]
    booked = paid.select("received", F.explode(F.array(*[F.struct(day.alias("day"), F.lit(i).alias("office")) for i, day in enumerate(days)])).alias("at"))
    daily = booked.groupBy("at.day").agg(*[
        F.coalesce(money_sum(F.when(F.col("at.office") == i, F.col("received"))), zero_money()).alias(name) for i, name in enumerate(("branch", "head_office"))])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    return daily.withColumn("ahead", F.sum(F.col("head_office") - F.col("branch")).over(so_far).cast(MONEY))


def run_cash_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Shanghai branch against the head office in New York."""
    return cash_cutoff(SourceTables(spark, source_dir).instalments, "Asia/Shanghai", "America/New_York")


def lease_documents(leases: DataFrame, instalments: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per lease contract, with its devices and its instalments, and
    return the documents as written.  Missing values stay null, and lists may be empty."""
    device = F.struct("serial", "model", "customer", epoch_ms_to_date("start_ms").alias("start_date"), "amount")
    devices = active_devices(leases).groupBy("contract_id").agg(F.sort_array(F.collect_list(device)).alias("devices"))
    history = instalment_lists(instalments)
    found = devices.join(history, "contract_id", "left").withColumn("instalments", F.coalesce("instalments", F.array().cast(history.schema["instalments"].dataType)))
    found.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return leases.sparkSession.read.schema(found.schema).json(path)


def run_lease_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_documents(t.device_leases, t.instalments, mart_path(spark, "lease_documents", source_dir))
