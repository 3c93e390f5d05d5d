"""Where the shipment margin comes from, and why it changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.functions.money import zero_money
from finspark.operators.aggregates import money_sum
from finspark.operators.joins import classify_items
from finspark.operators.ordering import nested_groups
from finspark.plans.sales import sales_cost_rows
from finspark.schemas import MONEY, QTY
from finspark.sources.tables import SourceTables


def margin_ranking(mart_rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Regions, their customers, and the customers' item classes, each ordered by shipment
    margin: a grand total on top and a total below each region."""
    def total(column: str, kind) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    measures = {"quantity": total("quantity", QTY), "net": total("net", MONEY), "margin": total("shipment_margin", MONEY)}
    return nested_groups(classify_items(mart_rows, classes), ["region", "customer_code", "item_class"], measures, "margin",
                         {0: ("grand_total", "above"), 1: ("region_total", "below")}, "class")


def run_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return margin_ranking(sales_cost_rows(t.shipment_lines, t.cost_ledger), t.item_classes)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in cents, rounded half up once, for whole numbers of
    a ten-thousandth of the currency unit and a denominator above 0."""
    step = denominator * 100
    size = F.abs(numerator) * 2 + step
    cents = F.call_function("div", size, step * 2)
    return (F.signum(numerator).cast("int") * cents / F.lit(100)).cast(MONEY)


def margin_bridge(mart_rows: DataFrame, classes: DataFrame, before: int = 2018, after: int = 2019) -> DataFrame:
    """Change of the shipment margin between two years per item class, split into volume,
    price, unit cost, and items sold in one of the years only (``assortment``)."""
    shipped = F.year("ship_date")
    rows = mart_rows.where(F.col("shipment_margin").isNotNull() & (F.col("ship_date") >= dt.date(min(before, after), 1, 1))
                           & (F.col("ship_date") < dt.date(max(before, after) + 1, 1, 1)) & shipped.isin(before, after))
    sums = {f"{short}{i}": F.coalesce(F.sum(F.when(shipped == year, F.col(column))), F.lit(0)).cast(QTY if short == "q" else MONEY)
            for i, year in enumerate((before, after))
            for short, column in {"q": "quantity", "n": "local_net", "c": "cost", "m": "shipment_margin"}.items()}
    items = rows.groupBy("item_code").agg(*[value.alias(name) for name, value in sums.items()])
    # Exact products of whole numbers: quantities in millionths, amounts in ten-thousandths.
    whole = {name: (F.col(name) * (10 ** 6 if name[0] == "q" else 10 ** 4)).cast("decimal(19,0)") for name in sums}
    price = rounded_ratio(whole["n1"] * whole["q0"] - whole["q1"] * whole["n0"], whole["q0"])
    unit_cost = rounded_ratio(whole["q1"] * whole["c0"] - whole["c1"] * whole["q0"], whole["q0"])
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    change = F.col("m1") - F.col("m0")
    items = items.withColumns({"price": F.when(both, price).otherwise(zero_money()), "unit_cost": F.when(both, unit_cost).otherwise(zero_money())})
    items = items.withColumns({"volume": F.when(both, change - F.col("price") - F.col("unit_cost")).otherwise(0),
                               "assortment": F.when(both, 0).otherwise(change)})
    return classify_items(items, classes).groupBy("item_class").agg(
        money_sum("m0").alias(f"margin_{before}"), *[money_sum(c).alias(c) for c in ("volume", "price", "unit_cost", "assortment")],
        money_sum("m1").alias(f"margin_{after}"))


def run_margin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return margin_bridge(sales_cost_rows(t.shipment_lines, t.cost_ledger), t.item_classes)
