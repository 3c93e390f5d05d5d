"""Order lines with everything that is known about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.operators.joins import Dimension, enrich_chain
from finspark.sources.tables import SourceTables


def regional_order_sheet(t: SourceTables, region: str, year: int) -> DataFrame:
    """One row per order line of customers in ``region`` ordered in ``year``, with its order,
    customer, part and supplier, and their nations.

    Part and supplier are added where they exist; a line without order, customer or customer's
    region is not in the sheet.
    """
    def nation(prefix: str, regions: DataFrame, columns: dict[str, str], required: bool) -> Dimension:
        area = Dimension(regions, {"n_regionkey": "r_regionkey"}, columns, required)
        return Dimension(t.nation, {f"{prefix}_nationkey": "n_nationkey"},
                         {"customer_nation" if prefix == "c" else "supplier_nation": "n_name"}, required, [area])

    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    ordered = t.orders.where((F.col("o_orderdate") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("o_orderdate") < F.lit(hi).cast("timestamp_ntz")))
    customer = Dimension(t.customer, {"o_custkey": "c_custkey"}, {"customer_name": "c_name"}, True,
                         [nation("c", t.region.where(F.col("r_name") == region), {}, True)])
    order = Dimension(ordered.withColumn("day", F.to_date("o_orderdate")), {"l_orderkey": "o_orderkey"}, {"order_date": "day"}, True, [customer])
    part = Dimension(t.part, {"l_partkey": "p_partkey"}, {"part_name": "p_name", "brand": "p_brand"})
    supplier = Dimension(t.supplier, {"l_suppkey": "s_suppkey"}, {"supplier_name": "s_name"}, False,
                         [nation("s", t.region, {"supplier_region": "r_name"}, False)])
    rows = enrich_chain(t.lineitem, [part, supplier, order])
    return rows.select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"), "order_date", "customer_name",
        "customer_nation", "part_name", "brand", "supplier_name", "supplier_nation", "supplier_region",
        F.col("l_quantity").alias("quantity"), (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))


def run_regional_order_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """European customers' order lines of 1996."""
    return regional_order_sheet(SourceTables(spark, source_dir), "EUROPE", 1996)
