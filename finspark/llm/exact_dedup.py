"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are split into groups by their byte length and then by successive runs of bytes
(*digits*).  A group of one text, or one whose bytes have ended, is settled; the others are
split again by the next digit.  Digits grow geometrically, so a text of n bytes needs
O(log n) passes, and a pass only moves the texts that still share everything read so far.
Equality is decided by the bytes themselves, never by a digest.

A group found in one pass has a number of its own, by which the next pass splits it further.

Each pass counts groups with a partial aggregation, so copies collapse before the shuffle
however many there are, and hands the result back with an equi-join whose document side
adaptive execution can split when one group is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import lower_ascii, materialise, read_source

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 64


def groups_of(rows: DataFrame, *keys: str) -> DataFrame:
    """Groups of two or more rows: their size ``n``, largest id ``top``, and a number of their own
    (``group``, the first row's number)."""
    return (rows.withColumn("row", F.monotonically_increasing_id()).groupBy(*keys)
            .agg(F.count("*").alias("n"), F.max("id").alias("top"), F.min("row").alias("group")).where("n > 1"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that every row belongs to.

    Texts are equal when identical after lower-casing A-Z.  Returns one row per input row:
    the id, ``keep_id`` (largest id of the group), ``group_size``, ``kept`` (this id is the
    one that stays) and ``text_sha256`` of the lower-cased text, which plays no part in the
    comparison.  Other input columns are ignored.

    A null text equals an empty one.  A null id never wins over another id; a group that
    has only null ids keeps them.  Rows repeated with the same id count in ``group_size``
    and share one decision.  An empty table gives an empty result.
    """
    body = lower_ascii(F.col(text_col)).cast("binary")
    rows = (docs.select(F.col(id_col).alias("id"), body.alias("body"))
            .withColumn("size", F.octet_length("body"))
            .withColumn("digit", F.substring("body", 1, FIRST_DIGIT_BYTES)))
    groups = groups_of(rows, "size", "digit")
    start, width = FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES
    split = (rows.withColumn("sha", F.sha2("body", 256))
             .join(groups, ["size", "digit"], "left"))
    settled = []
    while True:
        done = F.col("n").isNull() | (F.col("size") <= start)
        table = materialise(split.select(
            "id", "sha", "size", F.coalesce("n", F.lit(1)).alias("n"),
            F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("top")).alias("top"), "group",
            done.alias("done"),
            F.when(~done, F.expr(f"substring(body, {width + 1})")).alias("body")), "radix")
        settled.append(table.where("done"))
        rows = table.where("not done").drop("done", "n", "top")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
        start += width
        rows = rows.withColumnRenamed("group", "parent").withColumn("digit", F.substring("body", 1, width))
        keys = ["parent", "size", "digit"]
        groups = groups_of(rows, *keys)
        split = rows.join(groups, keys, "left")
    return reduce(DataFrame.unionByName, settled).select(
        F.col("id").alias(id_col), F.col("top").alias("keep_id"),
        F.col("n").alias("group_size"), F.col("id").eqNullSafe(F.col("top")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def run_exact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_groups(read_source(spark, source_dir, "documents"))
