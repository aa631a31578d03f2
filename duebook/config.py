"""Constants of the aging rules, kept in one place and used as parameter defaults."""

from __future__ import annotations

# Cell texts that spreadsheet readers treat as "missing" by default (compared exactly).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The two G/L accounts the reports read.
PREPAYMENT_ACCOUNT = "16740100"
PAYABLES_ACCOUNT = "31210100"
REPORT_ACCOUNTS = (PREPAYMENT_ACCOUNT, PAYABLES_ACCOUNT)

# Overdue buckets in display order, and the report columns that hold them.
BUCKETS = ("Not Due", "1-30 Days", "31-60 Days", "61-90 Days", "90+ Days")
BUCKET_COLUMNS = ("not_due", "days_1_30", "days_31_60", "days_61_90", "days_90_plus")
# Inclusive upper day bounds of the 1-30, 31-60 and 61-90 buckets.
BUCKET_UPPER_DAYS = (30, 60, 90)

# Report names.
AP_AGING = "AP Aging"
DOWNPAYMENTS = "Downpayments"
DEBIT_BALANCES = "Debit Balances"
REPORTS = (AP_AGING, DOWNPAYMENTS, DEBIT_BALANCES)

# The currency of ledgers that name none.
DEFAULT_CURRENCY = "EGP"
# Local units per EUR offered when no rate is given; every other currency defaults to 1.00.
SPECIAL_DEFAULT_RATES = {"EGP": 52.50, "TRY": 35.00}
FALLBACK_EUR_RATE = 1.00


def default_eur_rate(currency: str) -> float:
    """The rate offered for a currency when the user gives none."""
    return SPECIAL_DEFAULT_RATES.get(currency, FALLBACK_EUR_RATE)


# Date formats tried in order (Spark datetime patterns).
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Source spreadsheet headers of the six aging columns, and the column each becomes.
SOURCE_HEADERS = (
    ("Supplier", "supplier"),
    ("Vendor name", "vendor_name"),
    ("G/L Account", "gl_account"),
    ("Posting Date", "posting_date"),
    ("Payment date", "payment_date"),
    ("Amount in local currency", "amount_local"),
)
AGING_COLUMNS = tuple(column for _, column in SOURCE_HEADERS)

# Defaults for vendor keys that are missing.
DEFAULT_SUPPLIER = "N/A"
DEFAULT_VENDOR_NAME = "Unknown"

# Access roster defaults.
ALLOWED_SUFFIXES = ("example.com", "example.org")
ADMIN_EMAIL = "root@example.com"
ADMIN_ROLE = "Admin"
USER_ROLE = "User"

# Money types: cleaned amounts, per-vendor sums, and totals over a report.
AMOUNT_TYPE = "decimal(20,4)"
REPORT_MONEY_TYPE = "decimal(30,4)"
TOTAL_MONEY_TYPE = "decimal(38,4)"

# Run stamps under which reports are stored.
RUN_STAMP_FORMAT = "%d%m%Y"
