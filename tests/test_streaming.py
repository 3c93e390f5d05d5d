"""Streaming jobs: restarts resume from saved progress without loss or doubling."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from finspark.streaming.vouchers import department_credits_stream, sync_vouchers_stream
from tests.conftest import assert_same_rows, data_root


def _write(chunk, folder: str, i: int) -> None:
    pq.write_table(chunk, f"{folder}/gl_entries_{i:03d}.parquet")


def test_voucher_sync_resumes_after_stop(spark):
    import pyarrow as pa
    table = pq.read_table(str(data_root() / "odd" / "gl_entries.parquet"))
    n = table.num_rows
    first, second = table.slice(0, n // 2), table.slice(n // 2)
    late_repeats = table.slice(0, 40)  # copies arriving in a later file
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, mart, ck = f"{work}/inbox", f"{work}/mart", f"{work}/ck"
    import os
    os.makedirs(inbox)
    _write(first, inbox, 0)
    part1 = sync_vouchers_stream(spark, inbox, mart, ck, max_files_per_trigger=1)
    assert part1.count() == first.to_pandas()["voucher_id"].nunique()
    # The job stops; more files arrive, including late copies of earlier lines.
    _write(second, inbox, 1)
    _write(late_repeats, inbox, 2)
    _write(pa.concat_tables([second.slice(0, 10), first.slice(5, 10)]), inbox, 3)
    final = sync_vouchers_stream(spark, inbox, mart, ck, max_files_per_trigger=1)
    again = sync_vouchers_stream(spark, inbox, mart, ck, max_files_per_trigger=1)
    batch = spark.read.parquet(str(data_root() / "odd" / "gl_entries.parquet")).distinct() \
        .withColumn("month", F.trunc("bill_date", "month"))
    cols = batch.columns
    assert_same_rows(final.select(*cols).collect(), batch.collect(), cols)
    assert again.count() == final.count()
    assert final.groupBy("voucher_id").count().filter("count > 1").count() == 0


def test_department_totals_update_old_months(spark):
    import os
    import pyarrow as pa
    table = pq.read_table(str(data_root() / "odd" / "gl_entries.parquet"))
    order = table.to_pandas().sort_values("entered_at").index.to_list()
    table = table.take(pa.array(order))
    n = table.num_rows
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, result, ck = f"{work}/inbox", f"{work}/result", f"{work}/ck"
    os.makedirs(inbox)
    _write(table.slice(0, n // 3), inbox, 0)
    department_credits_stream(spark, inbox, result, ck)
    _write(table.slice(n // 3, n // 3), inbox, 1)
    _write(table.slice(2 * (n // 3)), inbox, 2)
    _write(table.slice(0, 30), inbox, 3)  # repeated lines arriving late
    got = department_credits_stream(spark, inbox, result, ck, max_files_per_trigger=1)
    src = spark.read.parquet(str(data_root() / "odd" / "gl_entries.parquet"))
    lines = src.select("voucher_id", "dept_code", "bill_date", "debit", "credit").distinct()
    expected = lines.groupBy("dept_code", F.trunc("bill_date", "month").alias("month")).agg(
        F.sum("credit").cast("decimal(19,4)").alias("credit"),
        F.sum("debit").cast("decimal(19,4)").alias("debit"), F.count(F.lit(1)).alias("lines"))
    assert_same_rows(got.collect(), expected.collect(), got.columns)


def test_batch_handlers_are_idempotent_on_retry(spark):
    from finspark.streaming.vouchers import (department_batch_counter, department_totals,
                                             voucher_upsert)
    src = spark.read.parquet(str(data_root() / "odd" / "gl_entries.parquet"))
    first, second = src.filter(F.col("voucher_id") % 2 == 0), src
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert = voucher_upsert(f"{work}/mart")
    count = department_batch_counter(f"{work}/store")
    for batch_id, batch in [(0, first), (1, second), (1, second)]:  # batch 1 runs twice
        upsert(batch, batch_id)
        count(batch, batch_id)
    mart = spark.read.parquet(f"{work}/mart")
    assert mart.count() == src.select("voucher_id").distinct().count()
    totals = department_totals(spark.read.parquet(f"{work}/store/deltas"))
    assert totals.agg(F.sum("lines")).first()[0] == src.select("voucher_id").distinct().count()


def test_streams_over_a_folder_without_ledger_files(spark):
    import os
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/inbox")
    mart = sync_vouchers_stream(spark, f"{work}/inbox", f"{work}/mart", f"{work}/ck1")
    assert mart.count() == 0 and "month" in mart.columns
    totals = department_credits_stream(spark, f"{work}/inbox", f"{work}/store", f"{work}/ck2")
    assert totals.count() == 0 and totals.columns == ["dept_code", "month", "credit", "debit", "lines"]


def test_streams_read_a_folder_of_part_files_like_one_file(spark):
    source = spark.read.parquet(str(data_root() / "odd" / "gl_entries.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source.repartition(3).write.parquet(f"{work}/in/gl_entries.parquet")
    mart = sync_vouchers_stream(spark, f"{work}/in", f"{work}/mart", f"{work}/ck")
    assert mart.count() == source.distinct().count()
    totals = department_credits_stream(spark, f"{work}/in", f"{work}/totals", f"{work}/ck2")
    assert totals.agg(F.sum("lines")).first()[0] == source.distinct().count()
