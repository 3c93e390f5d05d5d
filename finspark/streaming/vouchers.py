"""Streaming voucher-line mart and running department-month totals.

Both jobs read arriving ledger extract files with Structured Streaming and handle each
micro-batch with ``foreachBatch``:

1. the batch is de-duplicated with ``distinct``;
2. lines already recorded are removed with an anti-join against the month partitions
   the batch touches (a late copy has the same bill date, so the same month), so the
   lookup reads only those months' ids instead of keeping every id ever seen in a
   state store;
3. the new lines are written with Spark's commit protocol.

The stream checkpoint records which files each batch consumed.  A batch that is run
again after a failure finds its own committed output (voucher mart) or overwrites its
own batch-keyed output (department totals), so restarts never lose or double a line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.dates import month_start
from finspark.schemas import MONEY, SCHEMAS
from finspark.sources.sinks import mart_path, state_path

LEDGER_FILES = "gl_entries*.parquet"
#: Lines of a month that are de-duplicated and written together.
SLICE_LINES = 1_000_000


def ledger_stream(spark: SparkSession, input_dir: str, file_glob: str = LEDGER_FILES,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving ledger extracts of ``input_dir`` as a stream (declared schema).  An extract
    is a single file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS["gl_entries"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{input_dir.rstrip('/')}/{file_glob}")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def unseen_lines(rows: DataFrame, recorded: DataFrame | None,
                 recorded_filter: Column | None = None) -> DataFrame:
    """Rows whose ``(voucher_id, month)`` is not in ``recorded``.

    ``recorded`` is partitioned by month; only the months present in ``rows`` are read.
    The month list of a batch is bounded by the calendar, so it is gathered to plan the
    partition filter.
    """
    if recorded is None:
        return rows
    months = [r[0] for r in rows.select("month").distinct().collect()]
    if not months:
        return rows
    seen = recorded.filter(F.col("month").isin(months))
    if recorded_filter is not None:
        seen = seen.filter(recorded_filter)
    return rows.join(seen.select("voucher_id", "month"), ["voucher_id", "month"], "left_anti")


def _run(lines: DataFrame, handler, checkpoint: str) -> None:
    q = (lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def distinct_in_months(rows: DataFrame, sizes: dict[dt.date | None, int]) -> DataFrame:
    """Each line once, laid out for a table partitioned by month.

    A month of ``sizes`` lines is cut into slices by voucher id, each of about ``SLICE_LINES``
    lines.  Copies of a line share a slice, so the lines move through one shuffle for both.
    """
    def slices(month: dt.date | None) -> Column:
        return F.lit(1 + sizes.get(month, 0) // SLICE_LINES)

    # The calendar bounds the list of months.
    known = [c for month in sizes if month is not None for c in (F.lit(month), slices(month))]
    number = F.coalesce(F.create_map(*known)[F.col("month")], slices(None)) if known else slices(None)
    return (rows.withColumn("_slice", F.pmod(F.xxhash64("voucher_id"), number))
            .repartition("month", "_slice").distinct().drop("_slice"))


def voucher_upsert(mart: str):
    """Batch handler: append the batch's distinct lines not yet in the mart.

    Running it again for the same batch appends nothing: its committed lines are found
    by the anti-join.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", month_start("bill_date"))
        sizes = {r[0]: r[1] for r in rows.groupBy("month").count().collect()}
        new = unseen_lines(rows, read_if_present(batch.sparkSession, mart))
        # Laid out by month: each batch adds few files per touched month.
        distinct_in_months(new, sizes).write.mode("append").partitionBy("month").parquet(mart)
    return upsert


MART_COLUMNS = ["voucher_id", "bill_date", "account_code", "debit", "credit", "dept_code",
                "person_code", "vendor_code", "entered_at", "month"]


def sync_vouchers_stream(spark: SparkSession, input_dir: str, mart: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each batch's new distinct voucher lines to a month-partitioned mart;
    process every file available now, then return the mart."""
    _run(ledger_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger),
         voucher_upsert(mart), checkpoint)
    mart_schema = T.StructType([*SCHEMAS["gl_entries"].fields,
                                T.StructField("month", T.DateType(), True)])
    if read_if_present(spark, mart) is None:
        return spark.createDataFrame([], mart_schema)
    return spark.read.schema(mart_schema).parquet(mart)


def run_stream_voucher_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_path(spark, "vouchers_stream", source_dir)
    # Progress is keyed by source and mart, so a new mart never inherits old progress.
    out = sync_vouchers_stream(spark, source_dir, mart,
                               state_path(spark, "voucher_sync", f"{source_dir}|{mart}"))
    return out.select(*MART_COLUMNS)


def department_credits_stream(spark: SparkSession, input_dir: str, store: str,
                              checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running credit, debit and line totals per department and month over distinct
    voucher lines, fed by the stream; a late line updates its bill month.

    Each batch records the ids it counted (``counted``, partitioned by month and batch)
    and its per-department-month sums (``deltas``, partitioned by batch), both written
    with dynamic partition overwrite, so a re-run batch replaces its own output.  The
    totals are the sums of all batches' deltas (a department x month sized table).
    """
    deltas = f"{store}/deltas"
    _run(ledger_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger),
         department_batch_counter(store), checkpoint)
    found = read_if_present(spark, deltas)
    if found is None:
        found = spark.createDataFrame([], "dept_code string, month date, credit decimal(29,4), "
                                          "debit decimal(29,4), lines long, batch long")
    return department_totals(found)


def department_batch_counter(store: str):
    """Batch handler: record the batch's new lines and their per-department-month sums.

    Both outputs are keyed by batch id and written with dynamic partition overwrite,
    and earlier batches' ids are the only ones consulted, so running the handler again
    for the same batch replaces its output instead of adding to it.
    """
    counted, deltas = f"{store}/counted", f"{store}/deltas"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("voucher_id", "dept_code", "bill_date", "debit", "credit")
                .distinct().withColumn("month", month_start("bill_date")))
        new = unseen_lines(rows, read_if_present(batch.sparkSession, counted),
                           F.col("batch") < F.lit(batch_id))
        (new.select("voucher_id", "month", F.lit(batch_id).alias("batch"))
         .hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch").parquet(counted))
        (new.groupBy("dept_code", "month").agg(
            F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
            F.count(F.lit(1)).alias("lines"))
         .withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(deltas))
    return count_batch


def department_totals(deltas: DataFrame) -> DataFrame:
    """Current totals from the per-batch deltas."""
    return deltas.groupBy("dept_code", "month").agg(
        F.sum("credit").cast(MONEY).alias("credit"), F.sum("debit").cast(MONEY).alias("debit"),
        F.sum("lines").cast("long").alias("lines"))


def run_stream_department_month_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    store = mart_path(spark, "department_month_credits", source_dir)
    return department_credits_stream(
        spark, source_dir, store,
        state_path(spark, "department_month_credits", f"{source_dir}|{store}"))
