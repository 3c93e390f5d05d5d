"""Finance analytics on Spark.

Reusable ``DataFrame -> DataFrame`` operators (filters, lookups, pivots, subtotals,
running balances) and the reports and mart jobs composed from them: expense matrices,
payables ledgers, receipt accruals, sales cost and margin, and lease cost.
"""

__version__ = "0.1.0"
