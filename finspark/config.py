"""Business vocabulary that drives report logic.

These literals are data values of the source systems (Chinese ERP and leasing
databases).  They are collected here so that a deployment can override them in one
place; every operator takes them as defaults.
"""

from __future__ import annotations

# Credit days granted by each payment-terms name; any other name grants 0 days.
CREDIT_DAYS: dict[str, int] = {
    "预付货款": 0,  # prepaid
    "货到付款": 0,  # pay on delivery
    "现金": 0,  # cash
    "月结15天": 15,  # monthly settlement, 15 days
    "月结30天": 30,
    "月结45天": 45,
    "月结60天": 60,
}

# Payment-terms names settled on delivery.
ON_DELIVERY_TERMS: tuple[str, ...] = ("货到付款", "货到付款(委外)", "到付")

# Payment-terms names settled in advance.
PREPAID_TERMS: tuple[str, ...] = ("预付货款", "预付货款(委外)", "现金", "现金(委外)")

# The single terms name that marks a line-level estimate as prepaid.
PREPAID_TERMS_NAME = "预付货款"

# Warehouse names: assets are never accrued; the subcontract warehouse holds
# subcontracted (processing) receipts.
ASSET_WAREHOUSE = "资产仓"
SUBCONTRACT_WAREHOUSE = "委外仓"

# Order numbers containing this marker are subcontract (work) orders.
SUBCONTRACT_ORDER_MARK = "WO"

# Name of the local-currency payables account used for opening balances.
LOCAL_CURRENCY_ACCOUNT = "人民币"

# Balance direction labels: credit, flat, debit.
CREDIT_SIDE, FLAT, DEBIT_SIDE = "贷", "平", "借"

# Row labels of the payables ledger: opening balance, subtotal, total.
OPENING_LABEL, SUBTOTAL_LABEL, TOTAL_LABEL = "期初余额", "小计", "合计"

# Account classes: asset, liability, common, equity, cost, profit and loss.
ACCOUNT_CLASSES: tuple[str, ...] = ("资产", "负债", "共同", "权益", "成本", "损益")

# Item regions and the fallback item class: overseas, domestic, unclassified.
OVERSEAS, DOMESTIC, UNCLASSIFIED = "国外", "国内", "其他"

# Customer class code of overseas customers.
OVERSEAS_CUSTOMER_CLASS = "02001"

# Lease contracts of this type are excluded from lease reports.
EXCLUDED_CONTRACT_TYPE = 2

# Instalment state meaning "paid".
PAID_STATE = 1

# Epoch values at or below this many milliseconds mean "unset" in the leasing system.
UNSET_EPOCH_MS = 100_000

# Fixed UTC offset (hours) of the leasing system's local instants.
LEASE_UTC_OFFSET_HOURS = 8

# Straight-line depreciation life of a leased device, in months, and the factor
# applied to this year's cost for the reduced figure.
DEVICE_LIFE_MONTHS = 36
REDUCED_COST_FACTOR = "0.9"

# Number of instalment periods carried by the lease schedule.
LEASE_PERIODS = 36

# Day of month on which payment runs are made.
PAY_RUN_DAY = 15

# Logical names of the source tables, as reports refer to them, and the extract each
# one is read from.  A deployment whose extracts are named differently overrides this.
TABLE_NAMES: dict[str, str] = {
    "vouchers": "gl_entries",
    "accounts": "ledger_accounts",
    "people": "staff",
    "vendors": "suppliers",
    "vendor_terms": "supplier_terms",
    "receipts": "receipt_lines",
    "shipments": "shipment_lines",
    "costs": "cost_ledger",
    "item_classes": "item_classes",
    "leases": "device_leases",
    "instalments": "instalments",
    "stock": "stock_txns",
}

# Display labels of report columns, used when exporting labelled sheets.
COLUMN_LABELS: dict[str, str] = {
    "row_kind": "行类型",
    "account_code": "科目编码",
    "account_name": "科目名称",
    "month": "月份",
    "credit": "贷方金额",
    "debit": "借方金额",
    "dept_code": "部门编码",
    "person_code": "人员编码",
    "person_name": "人员名称",
    "vendor_code": "供应商编码",
    "vendor_name": "供应商名称",
    "balance": "余额",
    "direction": "方向",
}
