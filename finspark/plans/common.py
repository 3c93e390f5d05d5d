"""Helpers shared by the report modules."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

log = logging.getLogger("finspark")


#: Column metadata of ``voucher_id`` in tables that hold every line once.
_ONCE = "finspark.once"


def mark_distinct(lines: DataFrame) -> DataFrame:
    """Note on ``voucher_id`` that every row is a line of its own, so that reports read the
    table without de-duplicating it.  Selections and filters keep the note."""
    return lines.withMetadata("voucher_id", {_ONCE: True})


def distinct_lines(vouchers: DataFrame) -> DataFrame:
    """One row per voucher line.

    The ledger extract may store a line more than once, always as exact copies, so a
    ``distinct`` over any projection that keeps ``voucher_id`` leaves one row per
    line.  Project first (memos can be thousands of characters long): the distinct
    then hashes only the needed columns, runs as a codegen hash aggregate with a
    map-side partial step, and filters written after it are pushed below it to the
    scan.  A prepared ledger (:func:`mark_distinct`) is returned as it is.
    """
    if "voucher_id" not in vouchers.columns:
        raise ValueError("distinct_lines needs voucher_id among the selected columns")
    if vouchers.schema["voucher_id"].metadata.get(_ONCE):
        return vouchers
    return vouchers.distinct()


def report_count(df: DataFrame, counter: Column, what: str) -> int:
    """Evaluate a count aggregate (one distributed job) and log it."""
    n = df.agg(counter.alias("n")).first()["n"]
    log.info("%s: %d", what, n)
    return int(n)
