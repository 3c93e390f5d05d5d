"""Library operators not reached through a report, on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.dates import month_spine, period_columns
from finspark.functions.money import round_measure
from finspark.operators.aggregates import conditional_totals, crosstab, facet_values, \
    stack_sections, sum_by, with_footer, with_margins
from finspark.operators.custom import custom_measures, map_rows, share_of_total
from finspark.operators.filters import conform, cross_filter, fill_missing, in_period, \
    project, update_where, where, where_in, where_like
from finspark.operators.joins import enrich, join, restrict_to
from finspark.operators.ordering import find_first, sort_key
from finspark.operators.windows import apply_latest, group_total
from finspark.sources.sinks import sync_snapshot, write_table


def test_project_names_aliases_and_labels(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id long, name string, v double")
    out = project(df, ["id", "name as label", {"v * 2": "double_v"}], labels=[{"id": "编号"}])
    assert out.columns == ["编号", "label", "double_v"]
    assert out.first()[2] == 4.0
    assert project(df, "*", labels=[{"name": "x"}, {"name": "名称"}]).columns == ["id", "名称", "v"]


def test_where_operators_and_rejection(spark):
    df = spark.createDataFrame([(1, "K"), (2, "A"), (3, None)], "n int, d string")
    assert where(df, "n", ">>", 1).count() == 2
    assert where(df, "n", "<<", 2).count() == 1
    assert where(df, {"n": 2, "d": "A"}).count() == 1
    assert where(df, "d", "!=", "K").count() == 1  # null compares as unknown
    with pytest.raises(ValueError):
        where(df, "n", "!==", 1)


def test_in_period_forms(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2019, 1, 1),),
                                (dt.date(2019, 2, 28),), (dt.date(2019, 3, 1),)], "d date")
    assert in_period(df, "d", "2019-01", "2019-02").count() == 2
    assert in_period(df, "d", None, "2019-01").count() == 2
    assert in_period(df, "d", dt.date(2019, 1, 1), dt.date(2019, 3, 1),
                     whole_months=False).count() == 3


def test_like_and_membership_helpers(spark):
    df = spark.createDataFrame([("报销差旅费",), ("费用",), (None,)], "m string")
    assert where_like(df, "m", "报销%费").count() == 1
    assert where_like(df, "m", "报销%费", "fragments").count() == 2
    assert where_in(df, "m", []).count() == 3


def test_fill_missing_and_conform(spark):
    df = spark.createDataFrame([(None, None, " "), (D("1.5"), "x", "07")],
                               "fee decimal(19,4), name string, code string")
    out = fill_missing(df, {"fee": 0, "name": ""}, blank_to_null=["code"]).collect()
    assert [tuple(r) for r in out] == [(D("0"), "", None), (D("1.5"), "x", "07")]
    c = conform(df, [("code", "code", T.StringType()), ("region", "region", T.StringType())])
    assert c.columns == ["code", "region"] and c.filter("region is not null").count() == 0


def test_cross_filter_and_update_counts(spark):
    a = spark.createDataFrame([("美元", "V1"), ("人民币", "V1"), (None, "V2")], "currency string, vendor_code string")
    b = spark.createDataFrame([("x",)], "other string")
    kept = cross_filter({"a": a, "b": b}, {"currency": ["美元"], "vendor_code": []})
    assert kept["a"].count() == 1 and kept["b"].count() == 1
    marked, counter = update_where(a, F.col("vendor_code") == "V1", {"flag": True})
    assert a.agg(counter).first()[0] == 2
    assert marked.filter("flag").count() == 2 and marked.filter("flag is null").count() == 1


def test_join_prefix_and_null_safe(spark):
    left = spark.createDataFrame([("M", "S"), ("M", None)], "model string, serial string")
    right = spark.createDataFrame([("M", "S", 1), ("M", None, 2)], "model string, serial string, id long")
    plain = join(left, right, [("model", "model"), ("serial", "serial")], "left", prefix="r_")
    assert plain.columns == ["model", "serial", "r_model", "r_serial", "r_id"]
    assert sorted(r.r_id for r in plain.collect() if r.r_id is not None) == [1]
    safe = join(left, right, ["model", "serial"], "inner", null_safe=True)
    assert sorted(r.id for r in safe.collect()) == [1, 2]


def test_enrich_and_restrict(spark):
    fact = spark.createDataFrame([(1, "V1", "A"), (2, "V9", "A")], "id long, vendor_code string, acct string")
    vendors = spark.createDataFrame([("V1", "甲")], "vendor_code string, vendor_name string")
    accts = spark.createDataFrame([("A", "现金")], "acct string, acct_name string")
    out = enrich(fact, [(vendors, "vendor_code", "left"), (accts, "acct", "inner")])
    assert {r.id: r.vendor_name for r in out.collect()} == {1: "甲", 2: None}
    assert restrict_to(fact, vendors, ["vendor_code"]).count() == 1


def test_sums_crosstab_margins_footer_sections(spark):
    df = spark.createDataFrame([("A", 1, D("1.00")), ("A", 2, D("2.00")), ("B", 1, D("4.00"))],
                               "acct string, m int, v decimal(19,4)")
    s = {r.acct: (r.v, r.lines) for r in sum_by(df, ["acct"], ["v"]).collect()}
    assert s == {"A": (D(3), 2), "B": (D(4), 1)}
    wide = crosstab(df, ["acct"], "m", [1, 2, 3], F.sum("v"), names=["m1", "m2", "m3"])
    assert {r.acct: (r.m1, r.m2, r.m3) for r in wide.collect()} == {
        "A": (D(1), D(2), D(0)), "B": (D(4), D(0), D(0))}
    margins = with_margins(df, ["acct"], "m", "v").collect()
    kinds = {(r.row_kind, r.acct, r.m): r.v for r in margins}
    assert kinds[("grand_total", None, None)] == D(7)
    assert kinds[("row_total", "A", None)] == D(3) and kinds[("column_total", None, 1)] == D(5)
    foot = with_footer(df, ["v"], places=3).filter("row_kind = 'footer'").first()
    assert foot.v == D(7)
    empty_foot = with_footer(df.limit(0), ["v"]).collect()
    assert len(empty_foot) == 1 and empty_foot[0].v == D(0)
    stacked = stack_sections([("opening", df.select("acct")), ("detail", df)], section_col="sec")
    assert stacked.filter("row_kind = 'opening'").count() == 3
    assert stacked.filter("v is null").count() == 3


def test_conditional_totals_and_facets(spark):
    df = spark.createDataFrame([("V", "委外仓", D(5)), ("V", None, D(1)), ("W", "原料仓", None)],
                               "v string, wh string, g decimal(19,4)")
    out = {r.v: (r.sub, r.n) for r in conditional_totals(df, ["v"], {
        "sub": ("sum", "g", F.col("wh") == "委外仓"), "n": ("count", None, None)}).collect()}
    assert out == {"V": (D(5), 2), "W": (D(0), 1)}
    f = facet_values([(df, None), (df.withColumnRenamed("v", "x").withColumnRenamed("wh", "v"),
                                   F.col("v").isNotNull())], "v")
    assert sorted(r.v for r in f.collect()) == ["V", "W", "原料仓", "委外仓"]


def test_dates_and_rounding(spark):
    spine = month_spine(spark, "2018-11", "2019-02").collect()
    assert [r.month for r in spine] == [dt.date(2018, 11, 1), dt.date(2018, 12, 1),
                                        dt.date(2019, 1, 1), dt.date(2019, 2, 1)]
    assert [r.year for r in spine] == [2018, 2018, 2019, 2019]
    df = spark.createDataFrame([(dt.date(2019, 3, 5), D("-2.5"), D("1.005"))],
                               "d date, q decimal(18,6), m decimal(19,4)")
    pc = df.select(*[c.alias(n) for n, c in period_columns("d").items()]).first()
    assert tuple(pc) == ("2019", "201903", "2019-03", "2019-03-05")
    r = df.select(round_measure("q", "units").alias("u"), round_measure("m", "money2").alias("m2")).first()
    assert (r.u, r.m2) == (-2, D("1.01"))


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("a", 3), (None, 0)], "k string, v int")
    first = find_first(df, F.col("v") > 1, [sort_key("k"), sort_key("v", descending=True)]).collect()
    assert [(r.k, r.v) for r in first] == [("a", 3)]
    assert find_first(df, F.col("v") > 9, ["v"]).count() == 0
    ordered = [r.k for r in df.orderBy(sort_key("k", collation="UTF8_LCASE", nulls_last=True)).collect()]
    assert ordered == ["a", "a", "b", None]
    totals = group_total(df, ["k"], F.sum("v"), "k_total")
    assert {(r.k, r.k_total) for r in totals.collect()} == {("a", 4), ("b", 2), (None, 0)}


def test_latest_applies_to_all_rows(spark):
    df = spark.createDataFrame([("V", dt.date(2019, 1, 1), 1, "现金"), ("V", dt.date(2019, 2, 1), 2, "月结30天"),
                                ("V", dt.date(2019, 2, 1), 3, "到付")],
                               "v string, d date, id long, terms string")
    out = apply_latest(df, ["v"], ["d", "id"], ["terms"]).collect()
    assert {r.latest_terms for r in out} == {"到付"}


def test_custom_measures_and_map_rows(spark):
    df = spark.createDataFrame([("A", D(1)), ("A", D(3)), ("B", D(4))], "c string, net decimal(19,4)")
    out = {r.c: (r.net, r.share, r.unit) for r in custom_measures(df, ["c"], {
        "net": F.sum("net"), "share": share_of_total("net"), "unit": "元"}).collect()}
    assert out == {"A": (D(4), 0.5, "元"), "B": (D(4), 0.5, "元")}

    def doubled(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"c": pdf["c"], "twice": pdf["net"] * 2})

    got = map_rows(df.repartition(3), doubled, "c string, twice decimal(19,4)").collect()
    assert sorted((r.c, r.twice) for r in got) == [("A", D(2)), ("A", D(6)), ("B", D(8))]


def test_write_modes_and_snapshot(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    write_table(df, f"{work}/t")
    write_table(df, f"{work}/t")  # append is the default
    assert spark.read.parquet(f"{work}/t").count() == 2
    write_table(df, f"{work}/t", mode="overwrite")
    assert spark.read.parquet(f"{work}/t").count() == 1
    with pytest.raises(Exception):
        write_table(df, f"{work}/t", mode="error")
    write_table(df, f"{work}/csv", fmt="csv", options={"header": "true"})
    assert spark.read.option("header", True).csv(f"{work}/csv").first().name == "a"
    out = sync_snapshot({"people": df}, {"people": ["name"]}, f"{work}/snap")
    assert out["people"].columns == ["name"] and out["people"].count() == 1


def test_in_period_defaults_to_previous_month(spark):
    df = spark.createDataFrame([(dt.date(2019, 5, 31),), (dt.date(2019, 6, 1),), (dt.date(2019, 6, 30),),
                                (dt.date(2019, 7, 1),)], "d date")
    got = [r.d for r in in_period(df, "d", as_of=dt.date(2019, 7, 10)).collect()]
    assert got == [dt.date(2019, 6, 1), dt.date(2019, 6, 30)]
    assert in_period(df, "d", end="2019-05").count() == 1


def test_any_date_contains(spark):
    from finspark.operators.filters import any_date_contains
    df = spark.createDataFrame([(dt.date(2019, 3, 2), None), (None, None), (dt.date(2019, 4, 1), dt.date(2019, 3, 9))],
                               "paid_date_01 date, invoice_date_01 date")
    got = [r[0] for r in df.select(any_date_contains(["paid_date_01", "invoice_date_01"], "2019-03")).collect()]
    assert got == [True, False, True]


def test_source_tables_resolve_logical_names(spark):
    from finspark.sources.tables import SourceTables
    from tests.conftest import data_root
    t = SourceTables(spark, str(data_root() / "sf0.001"))
    assert t["vouchers"].columns == t.gl_entries.columns
    assert t.vendors.count() == t["suppliers"].count()
    custom = SourceTables(spark, str(data_root() / "sf0.001"), names={"ledger": "gl_entries"})
    assert custom["ledger"].count() == t.gl_entries.count()


def test_prefixed_join_keeps_every_lease_and_marks_its_stock_columns(spark):
    leases = spark.createDataFrame([("M1", "S1"), ("M1", "S2"), ("M2", None)], "model string, serial string")
    stock = spark.createDataFrame([("M1", "S1", 7), ("M1", "S1", 8), ("M2", None, 9)],
                                  "model string, serial string, cost int")
    j = join(leases, stock, ["model", "serial"], how="left", prefix="stock_")
    assert j.columns == ["model", "serial", "stock_model", "stock_serial", "stock_cost"]
    assert sorted((r.model, r.serial or "", r.stock_cost or 0) for r in j.collect()) == [
        ("M1", "S1", 7), ("M1", "S1", 8), ("M1", "S2", 0), ("M2", "", 0)]


def test_right_join_keeps_the_key_of_an_unmatched_row(spark):
    left = spark.createDataFrame([(1, "a")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (2, "y")], "k int, r string")
    assert sorted(map(tuple, join(left, right, ["k"], how="right").collect()), key=str) == [
        (1, "a", "x"), (2, None, "y")]
    with pytest.raises(ValueError):
        join(left, right.withColumnRenamed("r", "l"), ["k"])


def test_decimal_sums_are_exact(spark):
    # 0.01 + 0.02 + ... + 10.00 is 5005 hundredths times 100.
    df = spark.range(1, 1001).select((F.col("id") / 100).cast("decimal(19,4)").alias("v"))
    assert df.agg(F.sum("v")).first()[0] == D("5005.00")


def test_ancestry_follows_a_chain_of_any_length(spark):
    rows = [(2019, "1" * (2 * n + 2), n) for n in range(1, 25)]
    chart = spark.createDataFrame([(y, c, n) for y, c, n in rows], "year int, account_code string, level int")
    from finspark.operators.joins import account_ancestry
    deepest = account_ancestry(chart).where(F.col("account_code") == "1" * 50)
    assert deepest.agg(F.max("depth")).first()[0] == 23


def test_mean_device_cost_is_rounded_once(spark):
    # Made up: one cost of 0.009999 and 19,999 of zero have a mean of 0.00000049995.
    from finspark.operators.aggregates import device_cost
    stock = spark.range(20000).select(
        F.lit("M").alias("model"), F.lit("S").alias("serial"),
        F.when(F.col("id") == 0, 0.009999).otherwise(0).cast("decimal(18,6)").alias("cost"),
        F.lit(None).cast("string").alias("mo_number"), F.lit(None).cast("string").alias("ns_number"))
    assert device_cost(stock).first().avg_cost == D("0")


def test_json_export_keeps_null_fields(spark, work_dir):
    import json
    from finspark.sources.sinks import export_report
    path = f"{work_dir}/nulls-json"
    export_report(spark.createDataFrame([(1, None)], "a int, b string"), path, "json")
    assert [json.loads(r.value) for r in spark.read.text(path).collect()] == [{"a": 1, "b": None}]


def test_empty_partitioned_mart_reads_back(spark, work_dir):
    from finspark.sources.sinks import overwrite_mart
    df = spark.createDataFrame([], "v int, month date")
    back = overwrite_mart(df, f"{work_dir}/empty-mart", partition_by=["month"])
    assert back.columns == ["v", "month"] and back.count() == 0


def test_partitioned_jdbc_scan_needs_bounds(spark):
    from finspark.sources.tables import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://nowhere", "t", partition_column="id", num_partitions=4)
