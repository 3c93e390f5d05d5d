"""Money rules: accrual amounts and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.config import SUBCONTRACT_ORDER_MARK
from finspark.schemas import MONEY


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column, places: int = 4) -> Column:
    """Round half up to ``places`` and cast to ``decimal(19, places)``."""
    return F.round(c, places).cast(T.DecimalType(19, places))


def accrual_amount(order_no: Column | str, process_fee: Column | str,
                   tax_rate: Column | str, gross: Column | str,
                   mark: str = SUBCONTRACT_ORDER_MARK) -> Column:
    """Processing fee with tax for subcontract orders, gross amount otherwise.

    Subcontract: ``fee * (100 + trunc(rate)) / 100`` with a missing fee or rate
    counting 0.  Other lines (a missing order number included): gross, missing 0.
    """
    rate = F.coalesce(_c(tax_rate).cast("long"), F.lit(0))
    fee = F.coalesce(_c(process_fee), F.lit(0).cast(MONEY))
    subcontract = fee * (F.lit(100) + rate) / F.lit(100)
    other = F.coalesce(_c(gross), F.lit(0).cast(MONEY))
    return to_money(F.when(F.coalesce(_c(order_no).contains(mark), F.lit(False)),
                           subcontract).otherwise(other))


def round_measure(c: Column | str, kind: str) -> Column:
    """Report rounding: ``money2`` / ``money4`` half up, ``units`` truncated to a whole."""
    c = _c(c)
    if kind == "money2":
        return to_money(c, 2)
    if kind == "money4":
        return to_money(c, 4)
    if kind == "units":
        return c.cast("long")
    raise ValueError(f"unknown measure kind {kind!r}")


def zero_money() -> Column:
    """``0`` as ``decimal(19,4)``."""
    return F.lit(0).cast(MONEY)
