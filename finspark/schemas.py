"""Declared schemas of the source extracts.

Every source is read with one of these schemas, never with inference: codes keep their
leading zeros, money is ``decimal(19,4)``, quantities and rates ``decimal(18,6)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
QTY = T.DecimalType(18, 6)
STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ledger_accounts": _schema(
        ("year", INT), ("account_code", STRING), ("account_name", STRING),
        ("account_class", STRING), ("level", INT), ("by_person", BOOL), ("by_dept", BOOL),
        ("is_leaf", BOOL)),
    "staff": _schema(("person_code", STRING), ("person_name", STRING), ("dept_code", STRING)),
    "departments": _schema(("dept_code", STRING), ("dept_name", STRING), ("level", INT),
                           ("is_leaf", BOOL), ("begin_date", DATE)),
    "suppliers": _schema(
        ("vendor_code", STRING), ("vendor_name", STRING), ("terms_code", STRING),
        ("terms_name", STRING), ("verified_terms_code", STRING),
        ("verified_terms_name", STRING)),
    "supplier_terms": _schema(("vendor_name", STRING), ("terms_name", STRING), ("seq", BIGINT)),
    "gl_entries": _schema(
        ("voucher_id", BIGINT), ("sign", STRING), ("number", INT), ("line_no", INT),
        ("bill_date", DATE), ("year", INT), ("period", INT), ("memo", STRING),
        ("account_code", STRING), ("debit", MONEY), ("credit", MONEY),
        ("dept_code", STRING), ("person_code", STRING), ("vendor_code", STRING),
        ("entered_at", TS_NTZ)),
    "receipt_lines": _schema(
        ("line_id", BIGINT), ("receipt_id", BIGINT), ("receipt_date", DATE),
        ("order_no", STRING), ("po_terms_code", STRING), ("po_terms_name", STRING),
        ("warehouse_code", STRING), ("warehouse_name", STRING), ("vendor_code", STRING),
        ("currency", STRING), ("booked_date", DATE), ("item_code", STRING),
        ("item_name", STRING), ("spec", STRING), ("unit_name", STRING), ("quantity", QTY),
        ("net", MONEY), ("tax", MONEY), ("gross", MONEY), ("provisional", MONEY),
        ("material_fee", MONEY), ("process_fee", MONEY), ("settled_date", DATE),
        ("subcontract_line_id", BIGINT), ("subcontract_tax_rate", QTY),
        ("subcontract_terms_code", STRING)),
    "shipment_lines": _schema(
        ("line_id", BIGINT), ("shipment_id", BIGINT), ("shipment_no", STRING),
        ("ship_date", DATE), ("customer_code", STRING), ("customer_name", STRING),
        ("customer_overseas", BOOL), ("customer_class", STRING), ("currency", STRING),
        ("order_line_id", BIGINT), ("cost_key", BIGINT), ("item_code", STRING),
        ("item_name", STRING), ("item_class_code", STRING), ("quantity", QTY),
        ("net", MONEY), ("local_net", MONEY), ("settled", MONEY), ("discount", MONEY),
        ("unit_price", QTY), ("invoiced_qty", QTY), ("invoiced", MONEY)),
    "cost_ledger": _schema(
        ("cost_key", BIGINT), ("unit_cost", QTY), ("process_fee", MONEY),
        ("material_fee", MONEY), ("std_labor", MONEY), ("std_overhead", MONEY)),
    "item_classes": _schema(("item_code", STRING), ("class1", STRING), ("class2", STRING)),
    "device_leases": _schema(
        ("contract_id", STRING), ("serial", STRING), ("contract_no", STRING),
        ("manual_no", STRING), ("contract_type", INT), ("agent", STRING),
        ("agent_id", STRING), ("customer", STRING), ("servicer", STRING),
        ("model", STRING), ("signed_ms", BIGINT), ("start_ms", BIGINT),
        ("term_months", INT), ("periods", INT), ("amount", MONEY)),
    "instalments": _schema(
        ("arap_id", BIGINT), ("contract_id", STRING), ("serial", STRING),
        ("payer_id", STRING), ("period", INT), ("state", INT), ("paid_ms", BIGINT),
        ("invoiced_ms", BIGINT), ("invoiced", MONEY), ("received", MONEY)),
    "stock_txns": _schema(
        ("txn_id", BIGINT), ("model", STRING), ("serial", STRING), ("cost", QTY),
        ("mo_number", STRING), ("ns_number", STRING)),
    "orders": _schema(
        ("o_orderkey", BIGINT), ("o_custkey", BIGINT), ("o_orderdate", TS_NTZ)),
    "lineitem": _schema(
        ("l_orderkey", BIGINT), ("l_partkey", BIGINT), ("l_suppkey", BIGINT), ("l_linenumber", INT),
        ("l_quantity", DOUBLE), ("l_extendedprice", DOUBLE), ("l_discount", DOUBLE)),
    "customer": _schema(("c_custkey", BIGINT), ("c_name", STRING), ("c_nationkey", INT)),
    "supplier": _schema(("s_suppkey", BIGINT), ("s_name", STRING), ("s_nationkey", INT)),
    "part": _schema(("p_partkey", BIGINT), ("p_name", STRING), ("p_brand", STRING)),
    "nation": _schema(("n_nationkey", INT), ("n_name", STRING), ("n_regionkey", INT)),
    "region": _schema(("r_regionkey", INT), ("r_name", STRING)),
}

# Tables whose size does not grow with the business volume (chart of accounts, staff,
# item class file).  Only these are broadcast unconditionally; every other join leaves
# the strategy to the planner's size estimates and adaptive execution.
FIXED_SIZE_TABLES = frozenset({"ledger_accounts", "staff", "item_classes"})
