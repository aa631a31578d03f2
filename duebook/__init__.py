"""Accounts-payable aging on Spark: ledger cleaning, per-vendor aging reports, summaries,
spreadsheet ingestion and access-roster maintenance, as DataFrame transformations."""
