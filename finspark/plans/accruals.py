"""Receipt accruals: goods received but not yet settled, and when they fall due.

Terms are resolved once per vendor (a table the size of the vendor master) and joined
to receipt lines in a single join, so the large side is shuffled at most once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import ASSET_WAREHOUSE, PREPAID_TERMS_NAME, \
    SUBCONTRACT_ORDER_MARK, SUBCONTRACT_WAREHOUSE
from finspark.functions.dates import due_date_monthly, due_date_next_run, month_range, \
    month_start, next_month, parse_month
from finspark.functions.money import accrual_amount, zero_money
from finspark.functions.terms import alternate_terms_code, chosen_terms_code, \
    chosen_terms_source, credit_days, payment_bucket
from finspark.functions.text import delivery_label, is_blank, strip_blanks
from finspark.operators.aggregates import distinct_labels, money_sum, stack_sections
from finspark.operators.filters import fill_missing
from finspark.operators.joins import latest_lookup
from finspark.operators.ordering import materialize, number_rows
from finspark.operators.windows import latest_value
from finspark.schemas import MONEY
from finspark.sources.sinks import mart_path, overwrite_mart
from finspark.sources.tables import SourceTables

REPORT_MONTH = "2019-06"
AS_OF = dt.date(2019, 7, 5)


def vendor_terms_table(vendors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per vendor code: its name, terms fields and the hand-kept lookup's current terms
    for its trimmed name (``lookup_terms``)."""
    lk = latest_lookup(lookup, "vendor_name", "terms_name", "seq").select(
        F.col("vendor_name").alias("_lk_name"), F.col("terms_name").alias("lookup_terms"))
    v = vendors.select(
        "vendor_code", "vendor_name", F.col("terms_code").alias("v_terms_code"),
        F.col("terms_name").alias("v_terms_name"),
        F.col("verified_terms_code").alias("v_verified_code"),
        F.col("verified_terms_name").alias("v_verified_name"))
    return (v.join(lk, strip_blanks(v.vendor_name) == lk._lk_name, "left")
            .drop("_lk_name"))


def with_receipt_terms(receipts: DataFrame, vendors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Receipt lines with ``vendor_name``, the chosen ``terms_code``, its resolved
    ``terms_name`` (never null) and ``alt_code``.

    The code is the purchase order's; if blank, the vendor's when the subcontract
    order has none, else the vendor verification record's.  The name is the code's
    paired name, else the lookup entry, else blank; without a code, the lookup entry,
    else blank.
    """
    vt = vendor_terms_table(vendors, lookup)
    j = receipts.join(vt, "vendor_code", "left")
    src = chosen_terms_source("po_terms_code", "subcontract_terms_code")
    code = chosen_terms_code("po_terms_code", "subcontract_terms_code", "v_terms_code",
                             "v_verified_code")
    paired = (F.when(src == "po", F.col("po_terms_name"))
              .when(src == "vendor", F.col("v_terms_name"))
              .otherwise(F.col("v_verified_name")))
    j = j.withColumn("terms_code", code)
    name = F.when(~is_blank("terms_code"),
                  F.coalesce(paired, F.col("lookup_terms"), F.lit(""))).otherwise(
        F.coalesce(F.col("lookup_terms"), F.lit("")))
    return (j.withColumn("terms_name", name)
            .withColumn("alt_code", alternate_terms_code("v_terms_code", "v_verified_code"))
            .drop("v_terms_code", "v_terms_name", "v_verified_code", "v_verified_name",
                  "lookup_terms"))


def open_receipts(receipts: DataFrame, vendors: DataFrame, lookup: DataFrame,
                  cutoff_month: str | dt.date = REPORT_MONTH) -> DataFrame:
    """Receipt lines open at the end of ``cutoff_month``: not settled, not booked,
    in a warehouse other than the asset warehouse; fees filled with 0."""
    _, hi = month_range(cutoff_month, cutoff_month)
    rows = receipts.filter(
        F.col("settled_date").isNull() & F.col("booked_date").isNull()
        & F.col("warehouse_name").isNotNull()
        & (F.col("warehouse_name") != F.lit(ASSET_WAREHOUSE))
        & (F.col("receipt_date") < F.lit(hi)))
    out = with_receipt_terms(rows, vendors, lookup)
    return out.withColumns({
        "material_fee": F.coalesce("material_fee", zero_money()),
        "process_fee": F.coalesce("process_fee", zero_money())})


OPEN_COLUMNS = ["line_id", "receipt_id", "receipt_date", "vendor_code", "vendor_name",
                "order_no", "warehouse_name", "item_code", "quantity", "net", "gross",
                "provisional", "material_fee", "process_fee", "terms_code", "terms_name"]


def line_amount(df: DataFrame) -> Column:
    return accrual_amount("order_no", "process_fee", "subcontract_tax_rate", "gross")


def line_due_date(report_month: str | dt.date = REPORT_MONTH, as_of: dt.date = AS_OF) -> Column:
    first = parse_month(report_month)
    return due_date_monthly("receipt_date", credit_days("terms_name"),
                            first.replace(day=15), as_of)


def accrual_schedule(open_lines: DataFrame, report_month: str | dt.date = REPORT_MONTH,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Per vendor name and due date: the scheduled amount due, with the vendor's gross,
    prepaid and on-delivery sums repeated on its rows.

    A line's due date uses its own terms; the vendor's bucket uses the terms of its
    newest line.  Every due date of any line is a column for every vendor, so gross =
    prepaid + on delivery + the sum of the due amounts.  Vendors are grouped by name;
    unknown vendors form one null group (joins on the name are null-safe).
    """
    lines = open_lines.select(
        "vendor_name", "receipt_date", "line_id", "terms_name",
        line_amount(open_lines).alias("amount"),
        line_due_date(report_month, as_of).alias("due_date"))
    # One pass over the open lines: amount and newest line per vendor and due date.
    # This aggregate (vendors x due dates) is small and feeds every later step, so it
    # is materialised once instead of re-running the receipt pipeline per consumer.
    cells = materialize(lines.groupBy("vendor_name", "due_date").agg(
        money_sum("amount").alias("_amt"),
        F.max(F.struct("receipt_date", "line_id", "terms_name")).alias("_newest")))
    vendor = cells.groupBy("vendor_name").agg(
        F.sum("_amt").cast(MONEY).alias("gross"),
        F.max("_newest").getField("terms_name").alias("vendor_terms"))
    bucket = payment_bucket("vendor_terms")
    vendor = vendor.select(
        "vendor_name", "vendor_terms", "gross",
        F.when(bucket == "prepaid", F.col("gross")).otherwise(zero_money()).alias("prepaid"),
        F.when(bucket == "on_delivery", F.col("gross")).otherwise(zero_money()).alias("on_delivery"),
        (bucket == "scheduled").alias("_scheduled"))
    # The distinct due dates are pay-run days, so their number is bounded by the calendar.
    dates = cells.select(F.array_sort(F.collect_set("due_date"))).scalar()
    grid = vendor.withColumn("due_date", F.explode(dates))
    amounts = cells.select(F.col("vendor_name").alias("_v"), F.col("due_date").alias("_d"), "_amt")
    out = grid.join(amounts, grid.vendor_name.eqNullSafe(amounts._v)
                    & (grid.due_date == amounts._d), "left")
    return out.select(
        "vendor_name", "vendor_terms", "gross", "prepaid", "on_delivery", "due_date",
        F.when(F.col("_scheduled"), F.coalesce(F.col("_amt"), zero_money())).otherwise(zero_money())
        .cast(MONEY).alias("due_amount"))


def accrual_breakdown(open_lines: DataFrame) -> DataFrame:
    """Per vendor name: subcontracted (order number contains WO), purchased (other
    lines) and net totals of open lines."""
    amount = line_amount(open_lines)
    sub = F.coalesce(F.col("order_no").contains(SUBCONTRACT_ORDER_MARK), F.lit(False))
    return open_lines.groupBy("vendor_name").agg(
        F.coalesce(F.sum(F.when(~sub, amount)), zero_money()).cast(MONEY).alias("purchased"),
        F.coalesce(F.sum(F.when(sub, amount)), zero_money()).cast(MONEY).alias("subcontracted"),
        F.coalesce(F.sum("net"), zero_money()).cast(MONEY).alias("net_total"))


def accrual_lines(open_lines: DataFrame) -> DataFrame:
    """Line-level estimate: subcontract lines (subcontract warehouse) at their
    processing fee, purchases at their provisional amount; prepaid flag; next pay run."""
    sub = F.coalesce(F.col("warehouse_name") == F.lit(SUBCONTRACT_WAREHOUSE), F.lit(False))
    return open_lines.select(
        "line_id",
        F.when(sub, F.lit("subcontract")).otherwise(F.lit("purchase")).alias("kind"),
        F.when(sub, F.coalesce("process_fee", zero_money()))
        .otherwise(F.coalesce("provisional", zero_money())).cast(MONEY).alias("estimate"),
        F.coalesce(F.col("terms_name") == F.lit(PREPAID_TERMS_NAME), F.lit(False))
        .alias("prepaid"),
        due_date_next_run("receipt_date", credit_days("terms_name")).alias("due_date"))


def build_accruals_mart(open_lines: DataFrame, path: str) -> DataFrame:
    """Month-end accrual mart: open lines with chosen terms and accrual amount."""
    rows = open_lines.select("line_id", "receipt_date", "vendor_code", "vendor_name",
                             "order_no", "warehouse_name", "terms_code", "terms_name",
                             line_amount(open_lines).alias("amount"))
    return overwrite_mart(rows, path)


# ---------------------------------------------------------------- jobs


def _open(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return open_receipts(t.receipt_lines, t.suppliers, t.supplier_terms)


def _terms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return with_receipt_terms(t.receipt_lines, t.suppliers, t.supplier_terms)


def run_receipt_terms_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terms(spark, source_dir).select("line_id", "terms_code", "terms_name", "alt_code")


def run_open_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).select(*OPEN_COLUMNS)


def run_accrual_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return accrual_schedule(_open(spark, source_dir))


def run_accrual_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return accrual_breakdown(_open(spark, source_dir))


def run_accrual_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return accrual_lines(_open(spark, source_dir))


def run_build_accruals_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_accruals_mart(_open(spark, source_dir),
                               mart_path(spark, "accruals", source_dir))


def run_accrual_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines
    return r.select("line_id", line_amount(r).alias("amount"))


def run_receipt_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _terms(spark, source_dir)
    return t.select("line_id", credit_days("terms_name").alias("credit_days"),
                    line_due_date().alias("due_date"))


def run_receipt_next_run_due(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _terms(spark, source_dir)
    return t.select("line_id", due_date_next_run("receipt_date", credit_days("terms_name"))
                    .alias("due_date"))


def run_payment_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _terms(spark, source_dir)
    return t.select("line_id", "terms_name", payment_bucket("terms_name").alias("bucket"))


def run_latest_vendor_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _terms(spark, source_dir)
    latest = latest_value(t, ["vendor_code"], ["receipt_date", "line_id"],
                          ["line_id", "terms_name"])
    return latest.select("vendor_code", F.col("latest_line_id"),
                         F.col("latest_terms_name").alias("terms_name"))


def run_delivery_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _terms(spark, source_dir)
    labelled = t.select("vendor_code", month_start("receipt_date").alias("month"),
                        "receipt_date", "line_id",
                        delivery_label("terms_name", "receipt_date").alias("label"))
    return distinct_labels(labelled, ["vendor_code", "month"], "label",
                           ["receipt_date", "line_id"])


def accrual_delivery_notes(open_lines: DataFrame, report_month: str | dt.date = REPORT_MONTH,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Delivery notes of the accrual report: per vendor name and due date, the distinct
    delivery labels of open lines in first-seen order (receipt date, line), joined by
    plus signs."""
    labelled = open_lines.select(
        "vendor_name", line_due_date(report_month, as_of).alias("due_date"), "receipt_date",
        "line_id", delivery_label("terms_name", "receipt_date").alias("label"))
    return distinct_labels(labelled, ["vendor_name", "due_date"], "label",
                           ["receipt_date", "line_id"])


def run_accrual_delivery_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return accrual_delivery_notes(_open(spark, source_dir))


def run_receipt_fees_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    r = SourceTables(spark, source_dir).receipt_lines.select(
        "line_id", "material_fee", "process_fee", "po_terms_name", "po_terms_code")
    return fill_missing(r, {"material_fee": 0, "process_fee": 0, "po_terms_name": ""},
                        blank_to_null=["po_terms_code"])


def accrual_estimate_sections(lines: DataFrame) -> DataFrame:
    """Number and sum of the accrual estimates (:func:`accrual_lines`) in four sections:
    purchased or subcontracted, prepaid or not.  Empty sections show 0."""
    sums = lines.groupBy("kind", "prepaid").agg(F.count("*").alias("lines"), F.sum("estimate").alias("estimate"))
    sections = lines.sparkSession.createDataFrame(
        [(kind, prepaid) for kind in ("purchase", "subcontract") for prepaid in (True, False)],
        "kind string, prepaid boolean")
    return sections.join(sums, ["kind", "prepaid"], "left").select(
        "kind", "prepaid", F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("estimate", zero_money()).cast(MONEY).alias("estimate"))


def run_accrual_estimate_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    return accrual_estimate_sections(accrual_lines(_open(spark, source_dir)))


def accrual_page(schedule: DataFrame, due_dates: list[dt.date]) -> DataFrame:
    """The accrual schedule as displayed: one row per vendor with a column per due date,
    names descending (unknown vendors last), and a footer that adds up the rows as shown."""
    shown = T.DecimalType(19, 2)
    due = {f"due_{d:%Y_%m_%d}": F.sum(F.when(F.col("due_date") == d, F.col("due_amount"))) for d in due_dates}
    kept = ["gross", "prepaid", "on_delivery"]
    vendors = schedule.groupBy("vendor_name").agg(
        F.first("vendor_terms").alias("vendor_terms"),
        *[F.round(F.first(c), 2).cast(shown).alias(c) for c in kept],
        *[F.round(F.coalesce(v, zero_money()), 2).cast(shown).alias(c) for c, v in due.items()])
    amounts = [*kept, *due]
    vendors = materialize(vendors)
    footer = vendors.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(shown).alias(c) for c in amounts])
    rows = stack_sections([("vendor", vendors), ("footer", footer)])
    ranked = number_rows(rows, [F.col("row_kind").desc(), F.col("vendor_name").desc_nulls_last()])
    return ranked.select("position", "row_kind", "vendor_name", "vendor_terms", *amounts)


def run_accrual_page(spark: SparkSession, source_dir: str) -> DataFrame:
    dates = [dt.date(2019, month, 15) for month in (6, 7, 8, 9)]
    return accrual_page(accrual_schedule(_open(spark, source_dir)), dates)


def accrual_rollforward(receipts: DataFrame, end: str | dt.date) -> DataFrame:
    """Accrued payables of every vendor month by month, from its first receipt to ``end``:
    opening, goods received, cleared by settlement or booking, closing, and lines still open.

    Lines are reduced to vendor-months first; running sums then see one row per calendar month.
    """
    amount = accrual_amount("order_no", "process_fee", "subcontract_tax_rate", "gross")
    settled = F.least("settled_date", "booked_date")  # the one that is set, if only one is
    cleared = F.when(settled.isNotNull(), F.greatest(month_start(settled), month_start("receipt_date")))
    lines = receipts.where(F.col("warehouse_name") != ASSET_WAREHOUSE).select(
        "vendor_code", amount.alias("amount"), month_start("receipt_date").alias("received"), cleared.alias("cleared_in"))

    def moved(month: str, accrued: int) -> Column:
        return F.struct(F.col(month).alias("month"), (F.col("amount") * accrued).cast(MONEY).alias("accrued"),
                        (F.col("amount") * (1 - accrued)).cast(MONEY).alias("cleared"), F.lit(2 * accrued - 1).alias("open"))

    last = parse_month(end)
    monthly = (lines.select("vendor_code", F.explode(F.array(moved("received", 1), moved("cleared_in", 0))).alias("m")).where(F.col("m.month") <= last)
               .groupBy("vendor_code", "m.month").agg(money_sum("m.accrued").alias("accrued"), money_sum("m.cleared").alias("cleared"), F.sum("m.open").alias("open")))
    vendor = Window.partitionBy("vendor_code").orderBy("month")
    so_far = vendor.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.add_months(F.lead("month", 1, next_month(last)).over(vendor), -1)
    standing = monthly.withColumns({"closing": F.sum(F.col("accrued") - F.col("cleared")).over(so_far).cast(MONEY), "open_lines": F.sum("open").over(so_far),
                                    "until": until})
    # A month without movement repeats the closing of the one before it.
    dense = standing.withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    own = {c: F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(zero_money()) for c in ("accrued", "cleared")}
    return dense.select("vendor_code", F.col("at").alias("month"), (F.col("closing") - own["accrued"] + own["cleared"]).cast(MONEY).alias("opening"),
                        own["accrued"].alias("accrued"), own["cleared"].alias("cleared"), "closing", "open_lines")


def run_accrual_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued payables up to December 2019."""
    return accrual_rollforward(SourceTables(spark, source_dir).receipt_lines, "2019-12")
