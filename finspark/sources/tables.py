"""Scans of the source extracts with declared schemas.

A *source directory* holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Live databases are read over JDBC with the same schemas, partitioned on a numeric
column so that large tables are scanned by many tasks at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import TABLE_NAMES
from finspark.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a whole table of a source directory with its declared schema.

    The scan is lazy: column pruning and filters written later reach the Parquet
    reader (``ReadSchema`` / ``PushedFilters``).
    """
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              schema: T.StructType | None = None,
              partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table over JDBC.

    With ``partition_column`` and bounds the scan is split into ``num_partitions``
    range queries that run in parallel.  When ``schema`` is given the result is cast to
    it, so JDBC-inferred types never leak into reports.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC scan needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 1))
    df = reader.load()
    return conform_to_schema(df, schema) if schema is not None else df


def read_query(spark: SparkSession, url: str, sql: str, *,
               schema: T.StructType | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run a query inside the source database and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return conform_to_schema(df, schema) if schema is not None else df


def read_lookup(spark: SparkSession, path: str, schema: T.StructType, *,
                header: bool = True, encoding: str = "UTF-8",
                null_value: str = "") -> DataFrame:
    """Read a hand-kept CSV lookup file with an explicit schema (never inferred).

    Values stay as written, blanks included; quotes inside a value are doubled, and an
    unquoted ``null_value`` is null."""
    return spark.read.csv(path, header=header, schema=schema, encoding=encoding,
                          mode="PERMISSIVE", escape='"', nullValue=null_value, emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        col = F.col(src) if src is not None else F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class SourceTables:
    """Lazy accessor for the tables of one source directory.

    Tables are named by extract (``gl_entries``) or by logical name (``vouchers``),
    resolved through ``names`` (default :data:`finspark.config.TABLE_NAMES`).
    """

    spark: SparkSession
    source_dir: str
    names: dict[str, str] = field(default_factory=lambda: dict(TABLE_NAMES))
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        name = self.names.get(name, name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source_dir", "names"):
            raise AttributeError(name)
        return self[name]
