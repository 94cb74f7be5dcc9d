"""Invoice reconciliation on Spark: tax-portal records against purchase-ledger sheets."""
