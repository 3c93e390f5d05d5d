"""Sales cost and margin: the shipment cost mart and its roll-ups.

The mart joins each shipment line to its inventory cost rows and derives invoicing,
collection, cost and margin measures with exact decimal products rounded half up to
4 places.  Roll-ups aggregate once with grouping sets and reshape the small result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import DOMESTIC, OVERSEAS, OVERSEAS_CUSTOMER_CLASS
from finspark.functions.dates import month_range, month_start, months_between, period_columns
from finspark.functions.money import round_measure, to_money, zero_money
from finspark.operators.aggregates import grouping_sets, rollup_table, with_footer
from finspark.operators.custom import custom_measures, share_of_total
from finspark.operators.joins import classify_items, item_class_lookup
from finspark.operators.ordering import materialize, number_rows
from finspark.schemas import MONEY, QTY
from finspark.sources.sinks import mart_path, overwrite_mart
from finspark.sources.tables import SourceTables


MART_COLUMNS = ["line_id", "shipment_no", "ship_date", "month", "customer_code",
                "customer_name", "currency", "item_code", "item_name", "item_class_code",
                "quantity", "net", "local_net", "settled", "discount", "invoiced_qty",
                "invoiced", "uninvoiced_qty", "uninvoiced", "collected", "uncollected",
                "unit_cost", "cost", "shipment_margin", "collected_margin", "process_fee",
                "material_fee", "region"]


def region(overseas: Column | str = "customer_overseas",
           customer_class: Column | str = "customer_class") -> Column:
    """国外 when the customer is flagged overseas or in the overseas class, else 国内."""
    o = F.col(overseas) if isinstance(overseas, str) else overseas
    c = F.col(customer_class) if isinstance(customer_class, str) else customer_class
    flag = F.coalesce(o, F.lit(False)) | F.coalesce(c == F.lit(OVERSEAS_CUSTOMER_CLASS),
                                                    F.lit(False))
    return F.when(flag, F.lit(OVERSEAS)).otherwise(F.lit(DOMESTIC))


def sales_cost_rows(shipments: DataFrame, cost_ledger: DataFrame) -> DataFrame:
    """Shipment lines with a customer, an order line and an item class, each joined to
    every different cost row of its cost key (lines without cost are dropped), with
    measures.  Line ids are unique, so the result has no repeated rows."""
    s = shipments.filter((F.col("customer_code") != F.lit("")) & F.col("order_line_id").isNotNull()
                         & F.col("item_class_code").isNotNull())
    # Cost rows that are equal once missing fees count as zero are collapsed here.
    c = cost_ledger.select("cost_key", "unit_cost",
                           F.coalesce("process_fee", zero_money()).alias("process_fee"),
                           F.coalesce("material_fee", zero_money()).alias("material_fee")).distinct()
    j = s.join(c, "cost_key")
    q, price, inv_q = F.col("quantity"), F.col("unit_price"), F.col("invoiced_qty")
    unit_cost = F.col("unit_cost")
    rows = j.select(
        "line_id", "shipment_no", "ship_date",
        F.date_format("ship_date", "yyyy-MM").alias("month"),
        "customer_code", "customer_name", "currency", "item_code", "item_name",
        "item_class_code", "quantity", "net", "local_net", "settled", "discount",
        "invoiced_qty", "invoiced",
        (q - inv_q).cast(QTY).alias("uninvoiced_qty"),
        to_money((q - inv_q) * price).alias("uninvoiced"),
        F.col("invoiced").alias("collected"),
        to_money(q * price - F.col("invoiced")).alias("uncollected"),
        "unit_cost",
        to_money(unit_cost * q).alias("cost"),
        to_money(F.col("local_net") - unit_cost * q).alias("shipment_margin"),
        to_money(F.col("invoiced") - unit_cost * inv_q).alias("collected_margin"),
        "process_fee", "material_fee",
        region().alias("region"))
    return rows


def build_sales_cost_mart(shipments: DataFrame, cost_ledger: DataFrame, path: str) -> DataFrame:
    """Write the sales cost mart partitioned by month (overwrite).

    The write rebalances the rows by month.
    """
    rows = sales_cost_rows(shipments, cost_ledger)
    return overwrite_mart(rows, path, partition_by=["month"]).select(*MART_COLUMNS)


def run_build_sales_cost_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return build_sales_cost_mart(t.shipment_lines, t.cost_ledger,
                                 mart_path(spark, "sales_cost", source_dir))


def _in_months(df: DataFrame, start, end) -> DataFrame:
    lo, hi = month_range(start, end)
    return df.filter((F.col("ship_date") >= lo) & (F.col("ship_date") < hi))


def sales_cost_detail(shipments: DataFrame, cost_ledger: DataFrame, classes: DataFrame,
                      start: str | dt.date = "2019-01", end: str | dt.date = "2019-03"
                      ) -> DataFrame:
    """Mart rows of the chosen months as ``detail`` rows with period columns and item
    class, followed by one ``footer`` row of totals (nulls skipped)."""
    rows = sales_cost_rows(_in_months(shipments, start, end), cost_ledger)
    pc = period_columns("ship_date")
    rows = classify_items(rows, classes).select(
        "line_id", "ship_date", pc["year_text"].alias("year_text"),
        pc["month_key"].alias("month_key"), "item_code", "item_class", "quantity", "settled",
        "net", "cost", "shipment_margin")
    out = with_footer(rows, ["quantity", "settled", "net", "cost", "shipment_margin"],
                      zero_when_empty=False)
    return out.select("row_kind", "line_id", "ship_date", "year_text", "month_key",
                      "item_code", "item_class", "quantity", "settled", "net", "cost",
                      "shipment_margin")


def sales_by_item(mart_rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Exact sums of quantity, settled amount, material cost, net amount and shipment
    margin per item class, item code and item name."""
    rows = classify_items(mart_rows, classes)
    return rows.groupBy("item_class", "item_code", "item_name").agg(
        F.sum("quantity").cast(QTY).alias("quantity"),
        F.sum("settled").cast(MONEY).alias("settled"),
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("net").cast(MONEY).alias("net"),
        F.sum("shipment_margin").cast(MONEY).alias("shipment_margin"))


SALES_MEASURES = ("quantity", "settled", "cost", "net", "shipment_margin")


def sales_by_class(mart_rows: DataFrame, classes: DataFrame,
                   start: str | dt.date = "2019-01", end: str | dt.date = "2019-06"
                   ) -> DataFrame:
    """Five measures by month with item rows, class subtotals and a grand total.

    Each group present in the range has one row per month (0 when empty) and one with
    a null month for the whole range.  Quantities are truncated to whole units, money
    rounded half up to 2 places, after exact sums.
    """
    months = months_between(start, end)
    rows = classify_items(_in_months(mart_rows, start, end), classes).withColumn(
        "month", month_start("ship_date"))
    keys = ["item_class", "item_code", "item_name", "month"]
    item = ["item_class", "item_code", "item_name"]
    sets = {"item@": item, "item": [*item, "month"], "class_total@": ["item_class"],
            "class_total": ["item_class", "month"], "grand_total@": [], "grand_total": ["month"]}
    # The grouped table (groups x months) is small and read twice below; materialise it
    # so the shipment and cost pipeline runs once.
    g = materialize(grouping_sets(rows, sets, keys, [F.sum(m).alias(m) for m in SALES_MEASURES]))
    whole = g.filter(F.col("row_kind").endswith("@")).withColumn(
        "row_kind", F.regexp_replace("row_kind", "@", ""))
    by_month = g.filter(~F.col("row_kind").endswith("@")).select(
        *[F.col(c).alias("_m_" + c) for c in ["row_kind", *item, "month", *SALES_MEASURES]])
    grid = whole.select("row_kind", *item).withColumn(
        "month", F.explode(F.array(*[F.lit(m) for m in months])))
    cond = (F.col("row_kind") == F.col("_m_row_kind")) & (F.col("month") == F.col("_m_month"))
    for k in item:
        cond = cond & F.col(k).eqNullSafe(F.col("_m_" + k))
    dense = grid.join(by_month, cond, "left").select(
        "row_kind", *item, "month", *[F.col("_m_" + m).alias(m) for m in SALES_MEASURES])
    both = dense.unionByName(whole)

    def fmt(m: str) -> Column:
        return round_measure(F.coalesce(F.col(m), F.lit(0)),
                             "units" if m == "quantity" else "money2")

    return both.select("row_kind", *item, "month", *[fmt(m).alias(m) for m in SALES_MEASURES])


def sales_rollup(shipments: DataFrame) -> DataFrame:
    """Shipment net amount and line counts by region and item class code, each total
    placed above its groups: grand total, then each region's total and classes."""
    rows = shipments.select(region().alias("region"), "item_class_code", "net")
    r = rollup_table(rows, ["region", "item_class_code"],
                     {"net": F.sum("net").cast(MONEY), "lines": F.count(F.lit(1))},
                     kind_names=["grand_total", "region_total", "class"])
    ranked = number_rows(r, [F.col("_order")])
    return ranked.select("position", "row_kind", "region", "item_class_code", "net", "lines")


def class_share_of_total(shipments: DataFrame, year: int = 2019) -> DataFrame:
    """Net amount per item class code in ``year`` and its share of the year's total."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = shipments.filter((F.col("ship_date") >= lo) & (F.col("ship_date") < hi))
    out = custom_measures(rows, ["item_class_code"], {
        "net": F.sum("net").cast(MONEY), "share": share_of_total("net")})
    return out.select("item_class_code", "net", F.col("share").cast(T.DoubleType()))


# ---------------------------------------------------------------- jobs


def run_sales_cost_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sales_cost_detail(t.shipment_lines, t.cost_ledger, t.item_classes)


def run_sales_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    rows = sales_cost_rows(t.shipment_lines, t.cost_ledger)
    return sales_by_item(rows, t.item_classes)


def run_sales_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    rows = sales_cost_rows(_in_months(t.shipment_lines, "2019-01", "2019-06"),
                           t.cost_ledger)
    return sales_by_class(rows, t.item_classes)


def run_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup(SourceTables(spark, source_dir).shipment_lines)


def run_class_share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return class_share_of_total(SourceTables(spark, source_dir).shipment_lines)


def run_classify_items(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    items = t.shipment_lines.select("item_code").distinct()
    return classify_items(items, t.item_classes).select("item_code", "item_class")


def run_distinct_cost_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).cost_ledger.distinct()


def run_period_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir).shipment_lines
    pc = period_columns("ship_date")
    return s.select("line_id", *[c.alias(n) for n, c in pc.items()])


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++, relative standard
    deviation ``rsd``) and exact line counts."""
    s = SourceTables(spark, source_dir).shipment_lines
    customer = F.when(F.col("customer_code") != F.lit(""), F.col("customer_code"))
    return s.groupBy(month_start("ship_date").alias("month")).agg(
        F.approx_count_distinct(customer, rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("lines"))




def load_item_classes(lookup: DataFrame, aside_path: str) -> DataFrame:
    """One class per item of the hand-kept class file, with the number of its ``entries``.

    An item entered once gets its level-2 class, or level 1 when that is blank.  An item
    entered several times, even identically, gets the fallback class, and all its rows are
    written to ``aside_path`` for correction.
    """
    several = lookup.groupBy("item_code").agg(F.count("*").alias("entries")).where("entries > 1")
    overwrite_mart(lookup.join(several, "item_code", "left_semi").select(*lookup.columns), aside_path)
    entries = lookup.groupBy("item_code").agg(F.count("*").alias("entries"))
    return item_class_lookup(lookup).join(entries, "item_code").select("item_code", "item_class", "entries")
