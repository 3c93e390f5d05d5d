"""Vendor master data: vendors kept under several codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.money import zero_money
from finspark.operators.aggregates import money_sum
from finspark.operators.ordering import number_rows, sort_key
from finspark.plans.common import distinct_lines
from finspark.plans.payables import PAYABLES_PREFIX
from finspark.sources.tables import SourceTables


@F.pandas_udf(T.StringType())
def cleaned_name(names: pd.Series) -> pd.Series:
    """Names in one form of letters, brackets and digits (NFKC), without white space, in lower case."""
    return names.map(lambda name: None if name is None else "".join(unicodedata.normalize("NFKC", name).split()).lower())


def vendor_duplicates(vendors: DataFrame, vouchers: DataFrame, collation: str = "zh") -> DataFrame:
    """Vendors whose name matches that of another code, in groups numbered in dictionary order,
    with what was booked on each code.

    Names match whatever their case, blanks and width of characters; ``collation`` names the
    dictionary (``zh``: pinyin).
    """
    named = vendors.select("vendor_code", "vendor_name", cleaned_name("vendor_name").alias("name")).where("name != ''")
    groups = named.groupBy("name").agg(F.count("*").alias("codes"), F.min("vendor_code").alias("first_code")).where("codes > 1")
    numbered = number_rows(groups, [sort_key("name", collation=collation), F.col("first_code")], "group_no").select("name", "group_no")
    found = named.join(numbered, "name")
    lines = distinct_lines(vouchers.where("vendor_code is not null").select("voucher_id", "vendor_code", "account_code", "bill_date", "debit", "credit"))
    booked = lines.groupBy("vendor_code").agg(
        F.count("*").alias("lines"), F.max("bill_date").alias("last_posting"),
        money_sum(F.when(F.col("account_code").startswith(PAYABLES_PREFIX), F.col("credit") - F.col("debit"))).alias("balance"))
    return found.join(booked, "vendor_code", "left").select(
        "group_no", "vendor_code", "vendor_name", F.coalesce("lines", F.lit(0)).alias("lines"), "last_posting",
        F.coalesce("balance", zero_money()).alias("balance"))


def run_vendor_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return vendor_duplicates(t.suppliers, t.gl_entries)
