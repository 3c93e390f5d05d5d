"""Lease analysis, journal and vendor groups on hand-built rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from finspark.functions.dates import epoch_ms_to_zone_date
from finspark.operators.custom import WeightedQuantiles, measure_groups
from finspark.plans import journal, lease_analysis
from finspark.plans.leases import run_lease_schedule
from finspark.plans.vendors import vendor_duplicates
from finspark.schemas import SCHEMAS
from finspark.sources.tables import SourceTables
from tests.conftest import data_root


def rows_of(spark, table, *rows):
    """A source table with the columns given and nulls elsewhere."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_quantiles_by_weight_match_brute_force(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["hot", "hot", "hot", "a", None]), draw.randint(-5, 40), Decimal(draw.randint(1, 900)) / 7 // 1) for _ in range(4000)]
    rows = [r for r in rows if r[2] > 0]
    df = spark.createDataFrame(rows, "k string, days int, w decimal(19,4)").repartition(20)
    got = measure_groups(df, ["k"], WeightedQuantiles("days", "w", {"half": Fraction(1, 2), "most": Fraction(9, 10)}), fan_in=3).collect()
    assert len(got) == 3
    for r in got:
        own = sorted((d, w) for k, d, w in rows if k == r.k)
        total = sum(w for _, w in own)

        def reach(share):
            return next(d for d, _ in own if sum(w for e, w in own if e <= d) >= share * total)
        assert (r.rows, r.weight, r.half, r.most) == (len(own), total, reach(Decimal("0.5")), reach(Decimal("0.9")))


def test_future_rents_clamp_month_ends(spark):
    start = int(dt.datetime(2019, 8, 31, tzinfo=dt.timezone.utc).timestamp() * 1000)
    leases = rows_of(spark, "device_leases", dict(contract_id="c", serial="s", contract_type=1, start_ms=start, term_months=12, periods=4, amount=Decimal(300)))
    assert [tuple(r) for r in lease_analysis.future_rents(leases, dt.date(2019, 12, 31)).collect()] == [(None, 2020, 1, 2, Decimal(600))]
    assert [tuple(r) for r in lease_analysis.future_rents(leases, dt.date(2020, 2, 28)).collect()] == [(None, 2020, 1, 2, Decimal(600))]
    assert lease_analysis.future_rents(leases, dt.date(2020, 5, 31)).count() == 0


def test_yield_makes_rents_worth_the_cost(spark):
    cases = {"two": (190, 100, 2, 2), "loss": (300, 100, 2, 2), "even": (1200, 100, 12, 12), "long": (1000, 50, 36, 72), "one": (100, 100, 1, 1),
             "too cheap": (90, 100, 4, 4), "back": (-190, -100, 2, 2), "mixed": (-190, 100, 2, 2), "free": (0, 0, 3, 3)}
    leases = rows_of(spark, "device_leases", *[dict(contract_id=k, serial=k, model="m", contract_type=1, amount=Decimal(a), periods=n, term_months=t)
                                             for k, (_, a, n, t) in [*cases.items(), ("no cost", (0, 5, 5, 5))]])
    stock = rows_of(spark, "stock_txns", *[dict(txn_id=1, model="m", serial=k, cost=Decimal(c)) for k, (c, *_) in cases.items()])
    found = {r.serial: r.monthly_factor for r in lease_analysis.lease_yield(leases, stock).collect()}
    assert [k for k, f in found.items() if f is None] == [k for k in found if k in ("one", "too cheap", "mixed", "free", "no cost")]
    assert found["two"] == pytest.approx(1 / 0.9, rel=1e-9) and found["even"] == pytest.approx(1) and found["loss"] < 1
    for k in ("two", "loss", "even", "long", "back"):
        cost, amount, periods, term = cases[k]
        assert sum(amount / found[k] ** (i * (term // periods)) for i in range(periods)) == pytest.approx(cost, rel=1e-7)


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_zone_dates_around_a_clock_change(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(1552192200000,), (1552278600000,), (100000,), (None,)], "ms long")
        got = df.select(epoch_ms_to_zone_date("ms", "Asia/Shanghai"), epoch_ms_to_zone_date("ms", "America/New_York")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = dt.date(2019, 3, 9)
    assert [tuple(r) for r in got] == [(dt.date(2019, 3, 10), day), (dt.date(2019, 3, 11), dt.date(2019, 3, 11)), (None, None), (None, None)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lease_documents_hold_the_schedule(spark, dataset):
    source = str(data_root() / dataset)
    t = SourceTables(spark, source)
    docs = lease_analysis.lease_documents(t.device_leases, t.instalments, folder()).collect()
    schedule = {tuple(r) for r in run_lease_schedule(spark, source).collect()}
    assert {(d.contract_id, x.serial, *i) for d in docs for x in d.devices for i in d.instalments} == schedule
    assert len(docs) == t.device_leases.where("contract_type != 2").select("contract_id").distinct().count()
    assert all([x.serial for x in d.devices] == sorted(x.serial for x in d.devices) for d in docs)
    assert any(d.instalments == [] for d in docs) or all(d.instalments for d in docs)


def test_any_journal_page_is_read_alone(spark, monkeypatch):
    monkeypatch.setattr(journal, "VOLUME_PAGES", 2)
    day = dt.date(2019, 1, 1)
    lines = rows_of(spark, "gl_entries", *[dict(voucher_id=i, sign="转", number=i, bill_date=day - dt.timedelta(days=i % 3), account_code="1", debit=Decimal(i), credit=Decimal(1))
                                          for i in [*range(1, 321), 7, 7]])
    path = folder()
    pages = {r.page: r for r in journal.journal_pages(journal.write_journal(lines, path)).collect()}
    order = sorted(range(1, 321), key=lambda i: (day - dt.timedelta(days=i % 3), i))
    assert sorted(pages) == [1, 2, 3, 4, 5, 6, 7] and pages[7].lines == 20
    for number, page in pages.items():
        own = order[50 * (number - 1):50 * number]
        read = journal.read_page(spark, path, number)
        assert [r["凭证标识"] for r in read.collect()] == own
        assert (page.first_voucher_id, page.last_voucher_id, page.debit, page.brought_debit) == (own[0], own[-1], sum(own), sum(order[:50 * (number - 1)]))
        assert page.carried_credit == min(50 * number, 320)


def test_vendor_groups_in_dictionary_order(spark):
    names = {"1": "张三（上海）", "2": "张三 (上海)", "3": "阿里", "4": " 阿　里", "5": "Éclair", "6": "éclair ", "7": "ECLAT", "8": "eclat",
             "9": "李四", "10": " ", "11": "", "12": "李四\n"}
    vendors = rows_of(spark, "suppliers", *[dict(vendor_code=c, vendor_name=n) for c, n in names.items()])
    lines = rows_of(spark, "gl_entries", *[dict(voucher_id=i, bill_date=dt.date(2019, 1, i), vendor_code="3", account_code=a, debit=Decimal(0), credit=Decimal(5))
                                          for i, a in ((1, "2202"), (1, "2202"), (2, "1001"))])
    found = {r.vendor_code: r for r in vendor_duplicates(vendors, lines).collect()}
    groups = [{c for c, r in found.items() if r.group_no == n} for n in range(1, 6)]
    assert groups == [{"3", "4"}, {"12", "9"}, {"1", "2"}, {"5", "6"}, {"7", "8"}]
    assert found["3"][3:] == (2, dt.date(2019, 1, 2), Decimal(5)) and found["4"][3:] == (0, None, Decimal(0))
    assert found["1"].vendor_name == names["1"]
