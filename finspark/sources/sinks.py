"""Sinks: mart tables, full-snapshot refreshes and report exports.

Marts are Parquet directories written in ``overwrite`` mode.  Spark's file commit
protocol stages task output and publishes it at job commit, so a run stopped halfway
leaves no partial table visible and the next run replaces it entirely.

Locations come from the session, never from a machine-local temporary folder:

* marts: ``spark.finspark.martDir`` if set, else the session's warehouse directory;
* lineage cuts and stream progress: ``spark.checkpoint.dir`` (a shared folder on a
  cluster).
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import COLUMN_LABELS

MART_DIR_CONF = "spark.finspark.martDir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source directory, so marts of different sources never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def mart_root(spark: SparkSession) -> str:
    root = spark.conf.get(MART_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def mart_path(spark: SparkSession, name: str, source_dir: str | None = None) -> str:
    """Location of a mart table; keyed by source when a source directory is given."""
    parts = ["finspark_marts", name] if source_dir is None else [
        "finspark_marts", source_tag(source_dir), name]
    return _join(mart_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stream progress.

    ``spark.checkpoint.dir`` when the session names one; otherwise a folder under the
    session's warehouse directory, the other shared location every session names.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return root


def state_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """Checkpoint location of a streaming job reading ``source_dir``."""
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not base:
        base = _join(checkpoint_root(spark), "streams")
    return _join(base, name, source_tag(source_dir))


def write_table(df: DataFrame, path: str, *, mode: str = "append",
                partition_by: Sequence[str] = (), fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> None:
    """Write a table: append (default), overwrite, error or ignore; any file format."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: Mapping[str, str] | None = None,
               column_types: Mapping[str, str] | None = None) -> None:
    """Write a table to a database over JDBC.

    ``column_types`` declares database types for created tables (for example
    ``{"vendor_code": "VARCHAR(32)"}``), so string columns are not created as large
    text types that some databases cannot filter on.
    """
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{c} {t}" for c, t in column_types.items()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def overwrite_mart(df: DataFrame, path: str, *, partition_by: Sequence[str] = (),
                   rebalance: bool | None = None) -> DataFrame:
    """Replace a mart with ``df`` and return the mart as written.

    With ``rebalance`` (the default when partitioning) rows are first rebalanced by the
    partition columns: adaptive execution then writes each partition as few files,
    splits one too large for a task and merges small ones, instead of every task
    writing a small file into every partition.  It costs a shuffle, so it is skipped
    for partition columns with only a few values, where each task's files are already
    task-sized.  Partition overwrite is static for this write, so the whole previous
    snapshot is replaced, not only the partitions present in ``df``.
    """
    if rebalance is None:
        rebalance = bool(partition_by)
    laid_out = df.hint("rebalance", *partition_by) if rebalance else df
    write_table(laid_out, path, mode="overwrite", partition_by=partition_by,
                options={"partitionOverwriteMode": "static"})
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def sync_snapshot(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                  target_dir: str, *,
                  partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Full refresh of chosen columns of several tables into a mart directory."""
    out = {}
    for name, df in tables.items():
        cols = columns.get(name) or df.columns
        out[name] = overwrite_mart(df.select(*cols), _join(target_dir, name),
                                   partition_by=(partition_by or {}).get(name, ()))
    return out


def labelled_sheet(df: DataFrame, labels: Mapping[str, str] | None = None,
                   money_places: int = 2) -> DataFrame:
    """Columns renamed to display labels, decimals formatted with fixed places."""
    labels = {**COLUMN_LABELS, **(labels or {})}
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = F.format_number(c.cast(T.DecimalType(38, money_places)), money_places)
            # format_number groups thousands; sheets want plain numbers.
            c = F.regexp_replace(c, ",", "")
        cols.append(c.alias(labels.get(f.name, f.name)))
    return df.select(*cols)


def export_report(df: DataFrame, path: str, fmt: str = "json", *,
                  labels: Mapping[str, str] | None = None, money_places: int = 2,
                  single_file: bool = False) -> None:
    """Export a report as JSON records or as a labelled CSV sheet (overwriting).

    ``single_file`` gathers the output into one file; use it only for reports whose
    size is bounded (a report matrix), never for detail tables.
    """
    out = df if fmt == "json" else labelled_sheet(df, labels, money_places)
    if single_file:
        out = out.coalesce(1)
    if fmt == "json":
        out.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    elif fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
