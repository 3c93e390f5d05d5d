"""Payment-terms rules of purchasing: credit days, buckets, chosen codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from finspark.config import CREDIT_DAYS, ON_DELIVERY_TERMS, PREPAID_TERMS
from finspark.functions.text import is_blank


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_days(terms_name: Column | str, table: Mapping[str, int] = CREDIT_DAYS) -> Column:
    """Credit days of a terms name; unknown, blank or missing names give 0."""
    t = _c(terms_name)
    out = F.lit(0)
    expr = None
    for name, days in table.items():
        expr = (F.when(t == F.lit(name), F.lit(days)) if expr is None
                else expr.when(t == F.lit(name), F.lit(days)))
    return expr.otherwise(out) if expr is not None else out


def payment_bucket(terms_name: Column | str,
                   on_delivery: Sequence[str] = ON_DELIVERY_TERMS,
                   prepaid: Sequence[str] = PREPAID_TERMS) -> Column:
    """``on_delivery``, ``prepaid`` or ``scheduled`` by exact terms name."""
    t = _c(terms_name)
    return (F.when(t.isin(*on_delivery), F.lit("on_delivery"))
            .when(t.isin(*prepaid), F.lit("prepaid"))
            .otherwise(F.lit("scheduled")))


def chosen_terms_code(po_code: Column | str, subcontract_code: Column | str,
                      vendor_code: Column | str, verified_code: Column | str) -> Column:
    """The purchase order's terms code; if blank, the vendor's when the subcontract
    order has none, otherwise the vendor verification record's."""
    return (F.when(~is_blank(po_code), _c(po_code))
            .when(is_blank(subcontract_code), _c(vendor_code))
            .otherwise(_c(verified_code)))


def chosen_terms_source(po_code: Column | str, subcontract_code: Column | str) -> Column:
    """Which record the chosen terms code came from: ``po``, ``vendor`` or ``verified``."""
    return (F.when(~is_blank(po_code), F.lit("po"))
            .when(is_blank(subcontract_code), F.lit("vendor"))
            .otherwise(F.lit("verified")))


def alternate_terms_code(vendor_code: Column | str, verified_code: Column | str) -> Column:
    """Second code: the vendor's own code when blank (as stored), else the verified one."""
    return F.when(is_blank(vendor_code), _c(vendor_code)).otherwise(_c(verified_code))
