"""Builders of small input tables with the declared source schemas.

All rows the tests build with these helpers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finspark.schemas import SCHEMAS


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``name``'s schema; columns missing from a row dict are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
