"""The whole journal as a printed book: pages with totals brought and carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.config import COLUMN_LABELS
from finspark.functions.text import voucher_number
from finspark.operators.aggregates import money_sum
from finspark.operators.ordering import number_rows
from finspark.operators.windows import running_sum
from finspark.plans.common import distinct_lines
from finspark.schemas import MONEY
from finspark.sources.sinks import mart_path, write_table
from finspark.sources.tables import SourceTables

PAGE_LINES = 50
#: Pages kept in one folder of the written journal.
VOLUME_PAGES = 10_000
LABELS = {"page": "页码", "voucher_id": "凭证标识", "voucher_no": "凭证号", "bill_date": "制单日期", "memo": "摘要",
          "account_code": "科目编码", "debit": "借方金额", "credit": "贷方金额"}


def write_journal(vouchers: DataFrame, path: str) -> DataFrame:
    """Write all voucher lines in order of date and id with their page, headed by display labels,
    and return them under their own names.

    Positions come from counts of sorted slices, so no task sees more than its own slice.  Pages
    lie in volumes (folders), and in order within their files.
    """
    lines = distinct_lines(vouchers.select("voucher_id", voucher_number("sign", "number").alias("voucher_no"), "bill_date",
                                           "memo", "account_code", "debit", "credit"))
    placed = number_rows(lines, [F.col("bill_date"), F.col("voucher_id")], kind="long")
    page = F.floor((F.col("position") - 1) / PAGE_LINES) + 1
    placed = placed.withColumn("page", page).withColumn("volume", F.floor((F.col("page") - 1) / VOLUME_PAGES))
    labels = {**COLUMN_LABELS, **LABELS}
    write_table(placed.select("volume", *[F.col(c).alias(labels[c]) for c in LABELS]), path, mode="overwrite", partition_by=["volume"])
    return placed


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """The lines of one page of a written journal.  Only its volume is opened, and of that only
    the row groups that hold the page."""
    return (spark.read.parquet(path).where((F.col("volume") == (page - 1) // VOLUME_PAGES) & (F.col(LABELS["page"]) == page))
            .drop("volume").orderBy(LABELS["bill_date"], LABELS["voucher_id"]))


def journal_pages(placed: DataFrame) -> DataFrame:
    """One row per page with its first and last line, its totals, and the totals brought and carried forward."""
    place = F.struct("bill_date", "voucher_id")
    pages = placed.groupBy("page", "volume").agg(
        F.count("*").alias("lines"), F.min(place).getField("voucher_id").alias("first_voucher_id"),
        F.max(place).getField("voucher_id").alias("last_voucher_id"), money_sum("debit").alias("debit"), money_sum("credit").alias("credit"))
    summed = running_sum(pages.withColumn("book", F.lit(1)), ["book"], "volume", "page", {"carried_debit": "debit", "carried_credit": "credit"})
    return summed.select("page", "lines", "first_voucher_id", "last_voucher_id",
                         *[(F.col(f"carried_{c}") - F.col(c)).cast(MONEY).alias(f"brought_{c}") for c in ("debit", "credit")], "debit", "credit",
                         *[F.col(f"carried_{c}").cast(MONEY).alias(f"carried_{c}") for c in ("debit", "credit")])


def run_journal_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return journal_pages(write_journal(SourceTables(spark, source_dir).gl_entries, mart_path(spark, "journal", source_dir)))
