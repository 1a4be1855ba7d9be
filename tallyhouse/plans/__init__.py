"""Layer pipeline: bronze, silver and gold loads, exports and reconciliation."""
