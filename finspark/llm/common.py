"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.sources.tables import table_path


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of a source directory with the columns that are stored."""
    return spark.read.parquet(table_path(source_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """Folder that the driver and all executors see: the session's checkpoint folder, or
    the warehouse where none is named."""
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return base.rstrip("/")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Later steps start from the written files, so a lost executor never makes them repeat
    the work above.  The table lives as long as the run's other checkpoints.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether crc32 of the id's decimal text leaves ``part`` when divided by ``parts``
    (a null id is in no fold)."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % parts == part, F.lit(False))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays.  Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, letters, letters.lower())))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out to all cores where the input has fewer splits than the
    cluster has cores; larger inputs are left as they are read."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def bitmap(codes: DataFrame, size: int) -> np.ndarray:
    """``size`` bits (a power of two, 64 or more), of which those of the given hashes (``code``)
    are set.  Spark sets the bits; the driver gets a table of fixed size."""
    bit = F.expr(f"(code & {size - 1})")
    found = (codes.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, int(code & 63)))").alias("bits")).toArrow())
    bits = np.zeros(size >> 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not among those of a bitmap."""
    at = (codes & np.uint64(len(bits) * 64 - 1)) >> np.uint64(6)
    return (bits[at.astype(np.int64)] >> (codes & np.uint64(63)) & np.uint64(1)).astype(bool)


def add_parts(parts: DataFrame, kind: type) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of arrays of numbers (``sums``) for each ``part``; tasks add them up, and only the
    totals reach the driver."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(sums, kind)
        for part, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums.tobytes()])], ["part", "sums"])

    found = parts.repartition("part").mapInArrow(add, "part int, sums binary").toArrow()
    for part, sums in zip(found["part"].to_pylist(), found["sums"].to_pylist()):
        yield part, np.frombuffer(sums, kind)
