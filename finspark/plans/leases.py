"""Lease cost: instalment schedules, this year's invoicing and straight-line device cost.

Instalments match devices by contract only (every device of a contract shows the
whole contract's instalments).  Instalments are therefore aggregated per contract and
period first and joined to devices afterwards, so each contract's rows are reduced
before the join multiplies them by its devices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import DEVICE_LIFE_MONTHS, EXCLUDED_CONTRACT_TYPE, LEASE_PERIODS, \
    PAID_STATE, REDUCED_COST_FACTOR
from finspark.functions.dates import epoch_ms_to_date, shift_months
from finspark.functions.money import to_money
from finspark.functions.text import lease_term_label
from finspark.operators.aggregates import INSTALMENT_MEASURES, device_cost, \
    instalment_long, instalment_wide, year_activity
from finspark.operators.filters import any_date_contains, keyword_predicate
from finspark.operators.joins import join
from finspark.operators.ordering import number_rows
from finspark.schemas import MONEY
from finspark.sources.sinks import mart_path, overwrite_mart
from finspark.sources.tables import SourceTables

AS_OF = dt.date(2019, 12, 31)


def active_devices(leases: DataFrame) -> DataFrame:
    """Leased devices of every contract type except the excluded one."""
    return leases.filter(F.col("contract_type") != F.lit(EXCLUDED_CONTRACT_TYPE))


def kept_instalments(instalments: DataFrame) -> DataFrame:
    """Paid instalments with a pay time (neither missing nor 0)."""
    return instalments.filter((F.col("state") == F.lit(PAID_STATE))
                              & F.col("paid_ms").isNotNull() & (F.col("paid_ms") != 0))


def instalment_lists(instalments: DataFrame) -> DataFrame:
    """Each contract's instalment history as one list in order of period."""
    entry = F.struct("period", *INSTALMENT_MEASURES)
    return (instalment_long(kept_instalments(instalments), ["contract_id"]).groupBy("contract_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("instalments")))


def local_dates(leases: DataFrame) -> DataFrame:
    return leases.select("contract_id", "serial",
                         epoch_ms_to_date("signed_ms").alias("signed_date"),
                         epoch_ms_to_date("start_ms").alias("start_date"))


def lease_schedule(leases: DataFrame, instalments: DataFrame,
                   periods: int = LEASE_PERIODS, match: str = "contract",
                   paid_only: bool = True, exclude_type: bool = True) -> DataFrame:
    """Per device and period 1..``periods``: latest pay date and largest amount received
    (paid rows), latest invoice date and largest invoiced amount (invoiced rows).

    ``match`` chooses how instalments reach devices: ``contract`` (default) pairs a
    device with every instalment of its contract; ``serial`` also requires the serial
    to match; ``payer_agent`` further requires the payer to be the device's agent.
    ``paid_only`` keeps paid instalments with a pay time only; ``exclude_type`` drops
    devices of the excluded contract type.
    """
    devices = active_devices(leases) if exclude_type else leases
    inst = kept_instalments(instalments) if paid_only else instalments
    if match == "contract":
        per_contract = instalment_long(inst, ["contract_id"], periods)
        out = devices.select("contract_id", "serial").join(per_contract, "contract_id")
    elif match == "serial":
        per_device = instalment_long(inst, ["contract_id", "serial"], periods)
        out = devices.select("contract_id", "serial").join(per_device,
                                                            ["contract_id", "serial"])
    elif match == "payer_agent":
        per_payer = instalment_long(inst.withColumnRenamed("payer_id", "agent_id"),
                                    ["contract_id", "serial", "agent_id"], periods)
        out = devices.select("contract_id", "serial", "agent_id").join(
            per_payer, ["contract_id", "serial", "agent_id"])
    else:
        raise ValueError(f"unknown match {match!r}")
    return out.select("contract_id", "serial", "period", *INSTALMENT_MEASURES)


def lease_end_from_first_instalment(leases: DataFrame, instalments: DataFrame) -> DataFrame:
    """Final invoice and payment dates counted from the first instalment: its invoice
    date and its pay date plus the lease term (plain month arithmetic, day clamped).
    Devices without a first instalment get nulls."""
    first = lease_schedule(leases, instalments).filter(F.col("period") == 1)
    devices = active_devices(leases).select("contract_id", "serial", "term_months")
    j = devices.join(first, ["contract_id", "serial"], "left")
    return j.select("contract_id", "serial",
                    shift_months("invoice_date", F.col("term_months")).alias("final_invoice"),
                    shift_months("paid_date", F.col("term_months")).alias("final_payment"))


def lease_year_activity(leases: DataFrame, instalments: DataFrame,
                        as_of: dt.date = AS_OF, count_other: bool = False) -> DataFrame:
    """Per device with a kept instalment of its contract: invoices dated in ``as_of``'s
    year, distinct months invoiced in it, and the total invoiced (all periods)."""
    devices = active_devices(leases).select("contract_id", "serial")
    per_contract = year_activity(kept_instalments(instalments), ["contract_id"], as_of,
                                 count_other)
    return devices.join(per_contract, "contract_id").select(
        "contract_id", "serial", "year_invoices", "year_months", "total_invoiced")


def _with_cost(devices: DataFrame, stock_txns: DataFrame, life_months: int,
               factor: str) -> DataFrame:
    """Attach device cost (exact model and serial) and the stepwise-rounded yearly cost
    to devices carrying ``model``, ``term_months`` and ``year_months``."""
    costs = device_cost(stock_txns).select("model", "serial", F.col("avg_cost")
                                           .alias("device_cost"))
    j = devices.join(costs, ["model", "serial"], "left")
    j = j.withColumn("monthly", to_money(F.col("device_cost") / F.lit(life_months), 2))
    j = j.withColumn("year_cost", to_money(F.col("year_months") * F.col("monthly"), 2))
    j = j.withColumn("reduced", to_money(F.col("year_cost") * F.lit(factor).cast(
        T.DecimalType(4, 2)), 2))
    return j.withColumn("term_label", lease_term_label("term_months"))


def lease_cost(leases: DataFrame, instalments: DataFrame, stock_txns: DataFrame,
               as_of: dt.date = AS_OF, life_months: int = DEVICE_LIFE_MONTHS,
               factor: str = REDUCED_COST_FACTOR) -> DataFrame:
    """Straight-line monthly cost over ``life_months`` (whatever the lease term), this
    year's cost by invoiced months, and that cost times ``factor``; rounded half up
    to cents at each step; null without a device cost."""
    per_contract = year_activity(kept_instalments(instalments), ["contract_id"], as_of)
    devices = active_devices(leases).select("contract_id", "serial", "model", "term_months")
    j = _with_cost(devices.join(per_contract, "contract_id"), stock_txns, life_months, factor)
    return j.select("contract_id", "serial", "model", "term_label", "year_months",
                    "device_cost", "monthly", "year_cost", "reduced")


MART_BASE = ["contract_id", "serial", "contract_no", "customer", "agent", "start_date",
             "year_invoices", "year_months", "total_invoiced", "term_label", "device_cost",
             "monthly", "year_cost", "reduced"]
# Stored in the mart for searches.
SEARCH_COLUMNS = ["model", "signed_date", "start_ms"]


def build_lease_cost_mart(leases: DataFrame, instalments: DataFrame, stock_txns: DataFrame,
                          path: str, as_of: dt.date = AS_OF,
                          life_months: int = DEVICE_LIFE_MONTHS,
                          factor: str = REDUCED_COST_FACTOR) -> DataFrame:
    """Lease cost mart: contract fields, this year's invoicing, device and yearly cost,
    the 36 x 4 instalment columns of the contract-only schedule, and the same schedule as one
    list of entries, which searches read (overwrite).

    Instalments are aggregated per contract (activity) and per contract and period
    (schedule, widened per contract) before devices are joined, so each contract's
    rows are reduced before they are repeated for its devices.
    """
    kept = kept_instalments(instalments)
    activity = year_activity(kept, ["contract_id"], as_of)
    wide = instalment_wide(instalment_long(kept, ["contract_id"]), ["contract_id"])
    devices = active_devices(leases).select(
        "contract_id", "serial", "contract_no", "customer", "agent", "model", "term_months",
        "start_ms", epoch_ms_to_date("signed_ms").alias("signed_date"),
        epoch_ms_to_date("start_ms").alias("start_date"))
    rows = _with_cost(devices.join(activity, "contract_id"), stock_txns, life_months, factor)
    rows = rows.join(wide.join(instalment_lists(instalments), "contract_id", "left"), "contract_id", "left")
    extra = ["instalments", *[c for c in wide.columns if c != "contract_id"]]
    written = overwrite_mart(rows.select(*MART_BASE, *SEARCH_COLUMNS, *extra), path)
    return written.select(*MART_BASE)


def lease_end_dates(leases: DataFrame) -> DataFrame:
    """Final payment (signing + term) and final invoice (signing + term + 1) dates,
    keeping month ends at month end."""
    s = epoch_ms_to_date("signed_ms")
    return leases.select(
        "contract_id", "serial", s.alias("signed_date"),
        shift_months(s, F.col("term_months") + 1, sticky_end=True).alias("final_invoice"),
        shift_months(s, F.col("term_months"), sticky_end=True).alias("final_payment"))


def lease_search(leases: DataFrame, start: dt.date = dt.date(2019, 1, 1),
                 end: dt.date = dt.date(2019, 3, 31), keyword: str | None = "华",
                 columns: tuple[str, ...] = ("contract_no", "manual_no", "customer", "agent",
                                             "serial")) -> DataFrame:
    """Active leases starting in ``[start, end]`` (local dates, both included) whose
    text columns contain the keyword; numbered newest first."""
    d = epoch_ms_to_date("start_ms")
    rows = active_devices(leases).withColumn("start_date", d).filter(
        (F.col("start_date") >= start) & (F.col("start_date") <= end)
        & keyword_predicate(keyword, list(columns)))
    ranked = number_rows(rows.select("contract_id", "serial", "start_date", "customer",
                                     "start_ms"),
                         [F.col("start_ms").desc(), F.col("contract_id").asc(),
                          F.col("serial").asc()])
    return ranked.select("position", "contract_id", "serial", "start_date", "customer")


def lease_condition(start: dt.date | None = None, end: dt.date | None = None, keyword: str | None = None,
                    company: str | None = None, paid_text: str | None = None, invoiced_text: str | None = None,
                    signed_text: str | None = None, model: str | None = None,
                    keyword_columns: tuple[str, ...] = ("contract_no", "customer", "agent", "serial")) -> Column:
    """Whether a device of the lease cost mart meets every filter given.

    Start date in ``[start, end]`` (both included), keyword in one of ``keyword_columns``,
    agent equal to ``company``, ``model`` equal, and the signing date, any pay date or any
    invoice date (``yyyy-MM-dd``) containing a text.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("start_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("start_date") <= F.lit(end))
    if keyword:
        cond = cond & keyword_predicate(keyword, list(keyword_columns))
    for column, value in (("agent", company), ("model", model)):
        if value is not None:
            cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    if signed_text:
        cond = cond & any_date_contains(["signed_date"], signed_text)
    for date, text in (("paid_date", paid_text), ("invoice_date", invoiced_text)):
        if text:
            found = F.exists("instalments", lambda x: F.coalesce(x[date].cast("string").contains(text), F.lit(False)))
            cond = cond & F.coalesce(found, F.lit(False))
    return cond


def search_lease_mart(mart: DataFrame, **filters) -> DataFrame:
    """Devices of the lease cost mart for which every filter of :func:`lease_condition` holds,
    in no particular order."""
    return mart.filter(lease_condition(**filters))


def search_newest_first(mart: DataFrame, searches: dict[int, Column], columns: list[str]) -> DataFrame:
    """Results of several searches under their number, in one pass over the mart; ``position``
    counts each search's devices from the newest start."""
    met = F.array_compact(F.array(*[F.when(condition, F.lit(n)) for n, condition in searches.items()]))
    found = mart.select(F.explode(met).alias("search"), "start_ms", *columns)
    ranked = number_rows(found, [F.col("search"), F.col("start_ms").desc(), F.col("contract_id"), F.col("serial")])
    # One row per search.
    first = F.broadcast(ranked.groupBy("search").agg(F.min("position").alias("_first")))
    return (ranked.join(first, "search").withColumn("position", F.col("position") - F.col("_first") + 1)
            .select("search", "position", *columns))


def run_lease_mart_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five searches of the written lease mart among devices started in 2018 and 2019: by
    signing date, by company and pay date, by model and invoice date, by keyword, and all."""
    t = SourceTables(spark, source_dir)
    path = mart_path(spark, "lease_search", source_dir)
    build_lease_cost_mart(t.device_leases, t.instalments, t.stock_txns, path)
    columns = ["contract_id", "serial", "contract_no", "model", "agent", "customer", "signed_date",
               "start_date", "total_invoiced", "year_cost"]
    model = t.device_leases.agg(F.min("model")).first()[0]
    filters = {1: {"signed_text": "2018-1"},
               2: {"company": "华辰办公设备有限公司", "paid_text": "2019-03"},
               3: {"model": model, "invoiced_text": "2019-0"},
               4: {"keyword": "07", "keyword_columns": ("serial", "contract_no")},
               5: {}}
    conditions = {n: lease_condition(dt.date(2018, 1, 1), dt.date(2019, 12, 31), **f) for n, f in filters.items()}
    return search_newest_first(spark.read.parquet(path), conditions, columns)


def rent_arrears(leases: DataFrame, instalments: DataFrame,
                 as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Per payer, the instalments invoiced by ``as_of`` and not paid.

    An instalment issued again for the same payer, contract, device and period is one claim:
    paid when any of its rows is, else owed at its largest invoiced amount since its latest
    invoice.  A row without a serial is a claim of its own.
    """
    contracts = active_devices(leases).select("contract_id").distinct()
    date = epoch_ms_to_date("invoiced_ms")
    invoiced = F.col("invoiced").isNotNull() & F.coalesce(date <= as_of, F.lit(False))
    alone = F.when(F.col("serial").isNull(), F.col("arap_id"))
    claims = (instalments.join(contracts, "contract_id", "left_semi")
              .groupBy("payer_id", "contract_id", "serial", "period", alone.alias("alone")).agg(
                  F.max(F.when(invoiced, F.col("invoiced"))).alias("owed"),
                  F.max(F.when(invoiced, date)).alias("invoice"),
                  F.max(F.coalesce(F.col("state") == PAID_STATE, F.lit(False))).alias("paid")))
    return claims.where(F.col("owed").isNotNull() & ~F.col("paid")).groupBy("payer_id").agg(
        F.count("*").alias("open_claims"), F.sum("owed").cast(MONEY).alias("owed"),
        F.min("invoice").alias("oldest_invoice"))


def run_rent_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return rent_arrears(t.device_leases, t.instalments)


def lease_date_match(leases: DataFrame, instalments: DataFrame, text: str = "2019-03"
                     ) -> DataFrame:
    """Devices with a schedule row whose pay or invoice date (``yyyy-MM-dd``) contains
    the text."""
    sched = lease_schedule(leases, instalments)

    def hit(c: str) -> Column:
        return F.coalesce(F.date_format(c, "yyyy-MM-dd").contains(text), F.lit(False))

    return sched.filter(hit("paid_date") | hit("invoice_date")).select(
        "contract_id", "serial").distinct()


# ---------------------------------------------------------------- jobs


def run_lease_local_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return local_dates(SourceTables(spark, source_dir).device_leases)


def run_lease_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_schedule(t.device_leases, t.instalments)


def run_lease_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_year_activity(t.device_leases, t.instalments)


def run_device_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_cost(SourceTables(spark, source_dir).stock_txns)


def run_lease_term_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    terms = SourceTables(spark, source_dir).device_leases.select("term_months").distinct()
    return terms.select("term_months", lease_term_label("term_months").alias("label"))


def run_lease_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_cost(t.device_leases, t.instalments, t.stock_txns)


def run_build_lease_cost_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return build_lease_cost_mart(t.device_leases, t.instalments, t.stock_txns,
                                 mart_path(spark, "lease_cost", source_dir))


def run_lease_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return lease_end_dates(SourceTables(spark, source_dir).device_leases)


def run_shift_months(spark: SparkSession, source_dir: str) -> DataFrame:
    leases = SourceTables(spark, source_dir).device_leases
    d = epoch_ms_to_date("start_ms")
    return leases.select("contract_id", "serial",
                         shift_months(d, F.col("term_months")).alias("plain_end"),
                         shift_months(d, F.col("term_months"), sticky_end=True)
                         .alias("sticky_end"))


def run_lease_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return lease_search(SourceTables(spark, source_dir).device_leases)


def run_lease_date_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_date_match(t.device_leases, t.instalments)


def run_lease_schedule_by_serial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older device-level schedule: contract and serial match, every instalment, every
    contract type."""
    t = SourceTables(spark, source_dir)
    return lease_schedule(t.device_leases, t.instalments, match="serial", paid_only=False,
                          exclude_type=False)


def run_lease_schedule_payer_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule of instalments paid by the device's agent (contract, serial and payer)."""
    t = SourceTables(spark, source_dir)
    return lease_schedule(t.device_leases, t.instalments, match="payer_agent",
                          paid_only=True, exclude_type=False)


def run_lease_end_from_first_instalment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return lease_end_from_first_instalment(t.device_leases, t.instalments)


def run_join_prefixed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    stock = t.stock_txns.select(F.col("txn_id"), "model", "serial", "cost")
    j = join(t.device_leases.select("contract_id", "serial", "model"), stock,
             [("model", "model"), ("serial", "serial")], how="left", prefix="stock_")
    return j.select("contract_id", "serial", "model", "stock_txn_id", "stock_cost")
