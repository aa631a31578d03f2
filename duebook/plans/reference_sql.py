"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each constant is a complete query over the stored tables registered as views under their
table names. It is written independently of the Spark plans, as a plain statement of the
rules, so that comparing the two checks the Spark code. Queries whose result is
approximate, decoded from spreadsheet files, or built from a sequential fold have no
constant here; their tests use brute-force checks instead.
"""

from __future__ import annotations

from duebook import config

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.NULL_TOKENS)
_SPACE = r"[\s\pZ\x{0085}\x{000B}]"


def _nt(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _amount(col: str) -> str:
    s = _strip(col)
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL(20,4)) END, CAST(0 AS DECIMAL(20,4)))"
    )


def _account(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
        f"THEN coalesce(nullif(ltrim(split_part({col}, '.', 1), '0'), ''), '0') ELSE {col} END"
    )


NULL_TOKENS_SQL = f"""
SELECT ledger_id, row_no,
  {_nt('supplier')} AS supplier, {_nt('vendor_name')} AS vendor_name, {_nt('gl_account')} AS gl_account,
  {_nt('posting_date')} AS posting_date, {_nt('payment_date')} AS payment_date, {_nt('amount_local')} AS amount_local
FROM ap_line_items
"""

LEDGER_SCAN_SQL = """
SELECT ledger_id, row_no, supplier, vendor_name, gl_account, posting_date, payment_date, amount_local
FROM ap_line_items
"""

_CLEAN_CTE = f"""
nt AS ({NULL_TOKENS_SQL}),
clean AS (
  SELECT ledger_id, row_no,
    coalesce(supplier, '{config.DEFAULT_SUPPLIER}') AS supplier,
    coalesce(vendor_name, '{config.DEFAULT_VENDOR_NAME}') AS vendor_name,
    {_account('gl_account')} AS gl_account,
    {_ts('posting_date')} AS posting_date,
    {_ts('payment_date')} AS payment_date,
    {_amount('amount_local')} AS amount
  FROM nt
)"""

LEDGER_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

PARSE_DATES_SQL = f"WITH {_CLEAN_CTE} SELECT ledger_id, row_no, posting_date, payment_date FROM clean"
COERCE_AMOUNT_SQL = f"WITH {_CLEAN_CTE} SELECT ledger_id, row_no, amount FROM clean"
DEFAULT_VENDOR_KEYS_SQL = f"WITH {_CLEAN_CTE} SELECT ledger_id, row_no, supplier, vendor_name FROM clean"
NORMALIZE_ACCOUNT_SQL = f"WITH {_CLEAN_CTE} SELECT ledger_id, row_no, gl_account FROM clean"
AS_OF_DATE_SQL = f"WITH {_CLEAN_CTE} SELECT ledger_id, max(posting_date) AS as_of FROM clean GROUP BY ledger_id"

_AGED_CTE = f"""{_CLEAN_CTE},
as_of_dates AS (SELECT ledger_id, max(posting_date) AS as_of FROM clean GROUP BY ledger_id),
daysd AS (
  SELECT c.*, a.as_of,
    CAST(floor((epoch_us(a.as_of) - epoch_us(c.payment_date)) / 86400000000.0) AS BIGINT) AS days
  FROM clean c JOIN as_of_dates a USING (ledger_id)
),
aged AS (
  SELECT *, CASE WHEN payment_date IS NULL THEN 'Not Due'
                 WHEN as_of IS NULL THEN '90+ Days'
                 WHEN days < 0 THEN 'Not Due'
                 WHEN days <= 30 THEN '1-30 Days'
                 WHEN days <= 60 THEN '31-60 Days'
                 WHEN days <= 90 THEN '61-90 Days'
                 ELSE '90+ Days' END AS aging_bucket
  FROM daysd
)"""

ATTACH_AS_OF_SQL = f"WITH {_AGED_CTE} SELECT * FROM aged"
DAYS_OVERDUE_SQL = f"WITH {_AGED_CTE} SELECT ledger_id, row_no, days FROM aged"
AGING_BUCKET_SQL = f"WITH {_AGED_CTE} SELECT ledger_id, row_no, aging_bucket FROM aged"


def _report(where: str, having: str = "") -> str:
    return f"""
  SELECT ledger_id, supplier, vendor_name,
    CAST(sum(CASE WHEN aging_bucket = 'Not Due' THEN amount ELSE 0 END) AS DECIMAL(30,4)) AS not_due,
    CAST(sum(CASE WHEN aging_bucket = '1-30 Days' THEN amount ELSE 0 END) AS DECIMAL(30,4)) AS days_1_30,
    CAST(sum(CASE WHEN aging_bucket = '31-60 Days' THEN amount ELSE 0 END) AS DECIMAL(30,4)) AS days_31_60,
    CAST(sum(CASE WHEN aging_bucket = '61-90 Days' THEN amount ELSE 0 END) AS DECIMAL(30,4)) AS days_61_90,
    CAST(sum(CASE WHEN aging_bucket = '90+ Days' THEN amount ELSE 0 END) AS DECIMAL(30,4)) AS days_90_plus,
    CAST(sum(amount) AS DECIMAL(30,4)) AS total_balance
  FROM aged WHERE {where}
  GROUP BY ledger_id, supplier, vendor_name {having}"""


_AP = "gl_account IN ('16740100', '31210100')"
_DP = "gl_account = '16740100'"
_PY = "gl_account = '31210100'"

AP_AGING_SQL = f"WITH {_AGED_CTE} {_report(_AP)}"
PREPAYMENT_AGING_SQL = f"WITH {_AGED_CTE} {_report(_DP)}"
DEBIT_BALANCES_SQL = f"WITH {_AGED_CTE} {_report(_PY, 'HAVING sum(amount) > 0')}"

_BUNDLE_CTE = f"""{_AGED_CTE},
rows_ AS (
  SELECT ledger_id, 'AP Aging' AS report, * EXCLUDE (ledger_id) FROM ({_report(_AP)})
  UNION ALL
  SELECT ledger_id, 'Downpayments' AS report, * EXCLUDE (ledger_id) FROM ({_report(_DP)})
  UNION ALL
  SELECT ledger_id, 'Debit Balances' AS report, * EXCLUDE (ledger_id) FROM ({_report(_PY, 'HAVING sum(amount) > 0')})
),
bundle AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id, report
                 ORDER BY total_balance, supplier, vendor_name) AS INTEGER) AS position
  FROM rows_
)"""

REPORT_BUNDLE_SQL = f"WITH {_BUNDLE_CTE} SELECT * FROM bundle"

FILTER_ACCOUNT_SET_SQL = f"WITH {_AGED_CTE} SELECT * FROM aged WHERE {_AP}"
FILTER_ACCOUNT_SQL = f"WITH {_AGED_CTE} SELECT * FROM aged WHERE {_PY}"
AGING_PIVOT_SQL = f"WITH {_AGED_CTE} SELECT * EXCLUDE (total_balance) FROM ({_report(_AP)})"
DENSE_BUCKETS_SQL = f"""WITH {_AGED_CTE}, p AS ({_report(_AP)})
SELECT ledger_id, supplier, vendor_name, bucket_order, aging_bucket, amount FROM (
  SELECT ledger_id, supplier, vendor_name, 1 AS bucket_order, 'Not Due' AS aging_bucket, not_due AS amount FROM p
  UNION ALL SELECT ledger_id, supplier, vendor_name, 2, '1-30 Days', days_1_30 FROM p
  UNION ALL SELECT ledger_id, supplier, vendor_name, 3, '31-60 Days', days_31_60 FROM p
  UNION ALL SELECT ledger_id, supplier, vendor_name, 4, '61-90 Days', days_61_90 FROM p
  UNION ALL SELECT ledger_id, supplier, vendor_name, 5, '90+ Days', days_90_plus FROM p)"""
TOTAL_BALANCE_SQL = f"WITH {_AGED_CTE} SELECT ledger_id, supplier, vendor_name, total_balance FROM ({_report(_AP)})"
FILTER_POSITIVE_TOTAL_SQL = f"WITH {_AGED_CTE} SELECT * FROM ({_report(_PY)}) WHERE total_balance > 0"
SORT_BY_BALANCE_SQL = f"""WITH {_BUNDLE_CTE}
SELECT ledger_id, report, supplier, vendor_name, total_balance, position FROM bundle"""
REPORT_TOTALS_SQL = f"""WITH {_BUNDLE_CTE}
SELECT ledger_id, report, count(*) AS vendor_lines,
  CAST(sum(not_due) AS DECIMAL(38,4)) AS not_due, CAST(sum(days_1_30) AS DECIMAL(38,4)) AS days_1_30,
  CAST(sum(days_31_60) AS DECIMAL(38,4)) AS days_31_60, CAST(sum(days_61_90) AS DECIMAL(38,4)) AS days_61_90,
  CAST(sum(days_90_plus) AS DECIMAL(38,4)) AS days_90_plus, CAST(sum(total_balance) AS DECIMAL(38,4)) AS total_balance
FROM bundle GROUP BY ledger_id, report"""


def _fmt(col: str) -> str:
    return f"format('{{:,.2f}}', round_even(CAST({col} AS DECIMAL(38,4)), 2) + CAST(0 AS DECIMAL(38,2))) AS {col}"


FORMAT_AMOUNTS_SQL = f"""WITH {_BUNDLE_CTE}
SELECT ledger_id, report, supplier, vendor_name,
  {_fmt('not_due')}, {_fmt('days_1_30')}, {_fmt('days_31_60')}, {_fmt('days_61_90')},
  {_fmt('days_90_plus')}, {_fmt('total_balance')}
FROM bundle"""

DEBIT_BALANCE_LINES_SQL = f"""WITH {_AGED_CTE},
debit AS ({_report(_PY, 'HAVING sum(amount) > 0')})
SELECT a.ledger_id, a.row_no, a.supplier, a.vendor_name, a.posting_date, a.payment_date, a.amount, a.days, a.aging_bucket
FROM aged a SEMI JOIN debit d ON a.ledger_id = d.ledger_id AND a.supplier = d.supplier AND a.vendor_name = d.vendor_name
WHERE a.{_PY}"""

TOP_OVERDUE_VENDORS_SQL = f"""WITH {_AGED_CTE}, ap AS ({_report(_AP)}),
ranked AS (
  SELECT ledger_id, CAST(row_number() OVER (PARTITION BY ledger_id
           ORDER BY days_90_plus, supplier, vendor_name) AS INTEGER) AS rank,
         supplier, vendor_name, days_90_plus, total_balance
  FROM ap WHERE days_90_plus < 0
)
SELECT * FROM ranked WHERE rank <= 10"""

_RATE_CTE = f"""
rate AS (
  SELECT u.ledger_id,
    coalesce(nullif(upper({_strip('u.currency')}), ''), '{config.DEFAULT_CURRENCY}') AS currency,
    u.eur_rate AS given
  FROM ap_uploads u
),
resolved AS (
  SELECT r.ledger_id, r.currency,
    CAST(CASE WHEN r.given > 0 THEN r.given WHEN r.given <= 0 THEN NULL
              ELSE coalesce(c.default_eur_rate, {config.FALLBACK_EUR_RATE}) END AS DOUBLE) AS eur_rate,
    CASE WHEN r.given > 0 THEN 'given' WHEN r.given <= 0 THEN 'invalid' ELSE 'default' END AS rate_source
  FROM rate r LEFT JOIN currency_rates c ON c.currency = r.currency
)"""

RESOLVE_EUR_RATE_SQL = f"WITH {_RATE_CTE} SELECT * FROM resolved"


def _summary_cells(rate: str) -> str:
    cols = [("total", "total_balance")] + [(c, c) for c in config.BUCKET_COLUMNS]
    local = ", ".join(f"CAST(round_even(CAST(sum({src}) AS DOUBLE) / 1000, 0) AS BIGINT) AS {dst}" for dst, src in cols)
    eur = ", ".join(
        f"CAST(round_even(CAST(sum({src}) AS DOUBLE) / {rate} / 1000, 0) AS BIGINT) AS {dst}" for dst, src in cols
    )
    return local, eur


_LOCAL, _EUR = _summary_cells("any_value(r.eur_rate)")

LEDGER_AGING_SUMMARIES_SQL = f"""WITH {_BUNDLE_CTE}, {_RATE_CTE},
r_ AS (
  SELECT b.*, coalesce(r.currency, '{config.DEFAULT_CURRENCY}') AS currency,
         CASE WHEN r.ledger_id IS NULL THEN {config.default_eur_rate(config.DEFAULT_CURRENCY)} ELSE r.eur_rate END AS eur_rate
  FROM bundle b LEFT JOIN resolved r USING (ledger_id)
)
SELECT ledger_id, report, 'local' AS basis, 'k' || any_value(currency) AS unit, {_LOCAL}
FROM r_ r GROUP BY ledger_id, report
UNION ALL
SELECT ledger_id, report, 'eur' AS basis, 'kEUR' AS unit, {_EUR}
FROM r_ r GROUP BY ledger_id, report"""

UNIT_ROWS_SQL = LEDGER_AGING_SUMMARIES_SQL

_TOTAL_COLS = [("total", "total_balance")] + [(c, c) for c in config.BUCKET_COLUMNS]

ROUND_THOUSANDS_SQL = f"""WITH {_BUNDLE_CTE}
SELECT ledger_id, report, {", ".join(f"CAST(round_even(CAST(sum({src}) AS DOUBLE) / 1000, 0) AS BIGINT) AS {dst}" for dst, src in _TOTAL_COLS)}
FROM bundle GROUP BY ledger_id, report"""

CONVERT_TO_EUR_SQL = f"""WITH {_BUNDLE_CTE}, {_RATE_CTE},
t AS (SELECT ledger_id, report, {", ".join(f"sum({src}) AS {dst}" for dst, src in _TOTAL_COLS)} FROM bundle GROUP BY ledger_id, report)
SELECT t.ledger_id, t.report,
  coalesce(r.currency, '{config.DEFAULT_CURRENCY}') AS currency,
  CASE WHEN r.ledger_id IS NULL THEN {config.default_eur_rate(config.DEFAULT_CURRENCY)} ELSE r.eur_rate END AS eur_rate,
  {", ".join(f"CAST({dst} AS DOUBLE) / (CASE WHEN r.ledger_id IS NULL THEN {config.default_eur_rate(config.DEFAULT_CURRENCY)} ELSE r.eur_rate END) AS {dst}_eur" for dst, _ in _TOTAL_COLS)}
FROM t LEFT JOIN resolved r USING (ledger_id)"""

_ONE_LOCAL, _ONE_EUR = _summary_cells(str(config.default_eur_rate(config.DEFAULT_CURRENCY)))

AGING_SUMMARY_SQL = f"""WITH {_BUNDLE_CTE},
one AS (SELECT * FROM bundle WHERE ledger_id = (SELECT min(ledger_id) FROM ap_line_items))
SELECT report, 'local' AS basis, 'k{config.DEFAULT_CURRENCY}' AS unit, {_ONE_LOCAL} FROM one GROUP BY report
UNION ALL
SELECT report, 'eur' AS basis, 'kEUR' AS unit, {_ONE_EUR} FROM one GROUP BY report"""

REPORT_SINK_SQL = f"""WITH {_BUNDLE_CTE}
SELECT strftime(current_date, '%d%m%Y') AS run_stamp, * FROM bundle"""

COERCION_AUDIT_SQL = f"""WITH nt AS ({NULL_TOKENS_SQL})
SELECT ledger_id, count(*) AS lines,
  count(*) FILTER (WHERE supplier IS NULL) AS supplier_defaulted,
  count(*) FILTER (WHERE vendor_name IS NULL) AS name_defaulted,
  count(*) FILTER (WHERE posting_date IS NULL) AS posting_missing,
  count(*) FILTER (WHERE posting_date IS NOT NULL AND ({_ts('posting_date')}) IS NULL) AS posting_unparsed,
  count(*) FILTER (WHERE payment_date IS NULL) AS payment_missing,
  count(*) FILTER (WHERE payment_date IS NOT NULL AND ({_ts('payment_date')}) IS NULL) AS payment_unparsed,
  count(*) FILTER (WHERE amount_local IS NULL) AS amount_missing,
  count(*) FILTER (WHERE amount_local IS NOT NULL
    AND NOT regexp_full_match({_strip('amount_local')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS amount_zeroed,
  count(*) FILTER (WHERE coalesce(({_account('gl_account')}) NOT IN ('16740100', '31210100'), true)) AS account_unmatched
FROM nt GROUP BY ledger_id"""

ACCOUNT_MAPPING_AUDIT_SQL = f"""WITH nt AS ({NULL_TOKENS_SQL}),
g AS (SELECT gl_account AS raw_account, count(*) AS lines FROM nt GROUP BY gl_account)
SELECT raw_account, {_account('raw_account')} AS normalized_account,
  CASE ({_account('raw_account')}) WHEN '16740100' THEN 'prepayment' WHEN '31210100' THEN 'payables' ELSE 'none' END AS scope,
  lines
FROM g"""

VENDOR_NAME_VARIANTS_SQL = f"""WITH {_CLEAN_CTE}
SELECT supplier, list_sort(list_distinct(list(vendor_name))) AS names, count(*) AS lines
FROM clean GROUP BY supplier HAVING count(DISTINCT vendor_name) >= 2"""

SUPPLIER_NUMBER_VARIANTS_SQL = f"""WITH {_CLEAN_CTE},
spell AS (
  SELECT supplier, count(*) AS n,
    coalesce(nullif(ltrim(supplier, '0'), ''), '0') AS supplier_number
  FROM clean WHERE regexp_full_match(supplier, '[0-9]+') GROUP BY supplier
)
SELECT supplier_number, list_sort(list(supplier)) AS variants, sum(n) AS lines
FROM spell GROUP BY supplier_number HAVING count(*) >= 2"""

_ALL_ITEM_COLUMNS = (
    "ledger_id, row_no, company_code, supplier, vendor_name, document_number, document_type, gl_account, "
    "posting_date, payment_date, amount_local, local_currency, item_text, loaded_at"
)

REPEATED_LINE_AUDIT_SQL = f"""
SELECT ledger_id, row_no, count(*) AS copies,
  {_amount('amount_local')} AS amount,
  CAST({_amount('amount_local')} * (count(*) - 1) AS DECIMAL(30,4)) AS extra_amount
FROM ap_line_items
GROUP BY {_ALL_ITEM_COLUMNS}
HAVING count(*) >= 2"""

LATE_LINE_AUDIT_SQL = """WITH f AS (SELECT ledger_id, min(loaded_at) AS first_loaded_at FROM ap_line_items GROUP BY ledger_id)
SELECT i.ledger_id, count(*) AS lines,
  count(*) FILTER (WHERE i.loaded_at > f.first_loaded_at + INTERVAL 24 HOUR) AS late_lines,
  any_value(f.first_loaded_at) AS first_loaded_at, max(i.loaded_at) AS last_loaded_at
FROM ap_line_items i JOIN f USING (ledger_id) GROUP BY i.ledger_id"""

CURRENCY_CONSISTENCY_AUDIT_SQL = f"""WITH {_RATE_CTE},
lc AS (
  SELECT ledger_id, list_sort(list_distinct(list(upper({_strip('local_currency')})))) AS line_currencies
  FROM ap_line_items WHERE local_currency IS NOT NULL GROUP BY ledger_id
)
SELECT r.ledger_id, r.currency AS upload_currency,
  coalesce(lc.line_currencies, CAST([] AS VARCHAR[])) AS line_currencies,
  coalesce(lc.line_currencies, CAST([] AS VARCHAR[])) = [r.currency] AS consistent
FROM resolved r LEFT JOIN lc USING (ledger_id)"""

AGING_BACKFILL_MONTH_ENDS_SQL = f"""WITH {_CLEAN_CTE},
dated AS (SELECT * FROM clean WHERE posting_date IS NOT NULL),
b AS (
  SELECT ledger_id, last_day(CAST(min(posting_date) AS DATE)) AS first_me,
    CASE WHEN CAST(max(posting_date) AS DATE) = last_day(CAST(max(posting_date) AS DATE))
         THEN CAST(max(posting_date) AS DATE)
         ELSE last_day(CAST(max(posting_date) AS DATE) - INTERVAL 1 MONTH) END AS last_me
  FROM dated GROUP BY ledger_id
),
grid AS (
  SELECT ledger_id, CAST(last_day(m) AS DATE) AS month_end
  FROM b, generate_series(date_trunc('month', first_me), date_trunc('month', last_me), INTERVAL 1 MONTH) t(m)
  WHERE first_me <= last_me
),
x AS (
  SELECT g.ledger_id, g.month_end, d.amount,
    CAST(floor((epoch_us(CAST(g.month_end AS TIMESTAMP)) - epoch_us(d.payment_date)) / 86400000000.0) AS BIGINT) AS days,
    d.payment_date
  FROM grid g JOIN dated d ON d.ledger_id = g.ledger_id
   AND d.posting_date < CAST(g.month_end AS TIMESTAMP) + INTERVAL 1 DAY
   AND d.{_AP}
),
y AS (
  SELECT *, CASE WHEN payment_date IS NULL OR days < 0 THEN 'not_due' WHEN days <= 30 THEN 'days_1_30'
                 WHEN days <= 60 THEN 'days_31_60' WHEN days <= 90 THEN 'days_61_90' ELSE 'days_90_plus' END AS b
  FROM x
)
SELECT g.ledger_id, g.month_end,
  CAST(coalesce(sum(amount) FILTER (WHERE b = 'not_due'), 0) AS DECIMAL(38,4)) AS not_due,
  CAST(coalesce(sum(amount) FILTER (WHERE b = 'days_1_30'), 0) AS DECIMAL(38,4)) AS days_1_30,
  CAST(coalesce(sum(amount) FILTER (WHERE b = 'days_31_60'), 0) AS DECIMAL(38,4)) AS days_31_60,
  CAST(coalesce(sum(amount) FILTER (WHERE b = 'days_61_90'), 0) AS DECIMAL(38,4)) AS days_61_90,
  CAST(coalesce(sum(amount) FILTER (WHERE b = 'days_90_plus'), 0) AS DECIMAL(38,4)) AS days_90_plus,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_balance
FROM grid g LEFT JOIN y ON y.ledger_id = g.ledger_id AND y.month_end = g.month_end
GROUP BY g.ledger_id, g.month_end"""

AGING_HISTORY_SQL = f"""WITH {_AGED_CTE}, ap AS ({_report(_AP)}),
t AS (SELECT ledger_id, sum(total_balance) AS total_balance, sum(days_90_plus) AS days_90_plus FROM ap GROUP BY ledger_id),
h AS (
  SELECT u.company_code, t.ledger_id, a.as_of, t.total_balance, t.days_90_plus
  FROM t JOIN as_of_dates a USING (ledger_id) JOIN ap_uploads u USING (ledger_id) WHERE a.as_of IS NOT NULL
)
SELECT company_code, ledger_id, as_of,
  CAST(total_balance AS DECIMAL(38,4)) AS total_balance, CAST(days_90_plus AS DECIMAL(38,4)) AS days_90_plus,
  lag(ledger_id) OVER w AS previous_ledger_id,
  CAST(total_balance - lag(total_balance) OVER w AS DECIMAL(38,4)) AS change_total
FROM h WINDOW w AS (PARTITION BY company_code ORDER BY as_of, ledger_id)"""

_CURRENT_CTE = f"""{_AGED_CTE}, ap AS ({_report(_AP)}),
cur AS (
  SELECT company_code, arg_max(ledger_id, (uploaded_at, ledger_id)) AS ledger_id FROM ap_uploads GROUP BY company_code
),
current_rows AS (
  SELECT c.company_code, ap.* FROM ap JOIN cur c USING (ledger_id)
)"""

CURRENT_COMPANY_AGING_SQL = f"WITH {_CURRENT_CTE} SELECT * FROM current_rows"

GROUP_VENDOR_EXPOSURE_EUR_SQL = f"""WITH {_CURRENT_CTE}, {_RATE_CTE}
SELECT supplier, count(DISTINCT ledger_id) AS ledgers,
  sum(CAST(not_due AS DOUBLE) / eur_rate) AS not_due_eur,
  sum(CAST(days_1_30 AS DOUBLE) / eur_rate) AS days_1_30_eur,
  sum(CAST(days_31_60 AS DOUBLE) / eur_rate) AS days_31_60_eur,
  sum(CAST(days_61_90 AS DOUBLE) / eur_rate) AS days_61_90_eur,
  sum(CAST(days_90_plus AS DOUBLE) / eur_rate) AS days_90_plus_eur,
  sum(CAST(total_balance AS DOUBLE) / eur_rate) AS total_eur
FROM current_rows JOIN resolved USING (ledger_id)
WHERE eur_rate IS NOT NULL
GROUP BY supplier"""

# -- roster and access ------------------------------------------------------------------------

def _email(col: str) -> str:
    # Full Unicode lower-casing maps capital dotted I to i + combining dot above.
    return f"lower(replace({_strip(col)}, 'İ', 'i̇'))"


ROSTER_NORMALIZE_SQL = f"""
SELECT seq, {_email('email')} AS email, {_strip('name')} AS name, role, added_date FROM roster_entries"""

_FIRST_CTE = f"""
norm AS ({ROSTER_NORMALIZE_SQL}),
first_row AS (
  SELECT email, arg_min(seq, seq) AS seq, arg_min(name, seq) AS name, arg_min(role, seq) AS role
  FROM norm WHERE email IS NOT NULL GROUP BY email
)"""


def _suffix(col: str) -> str:
    return "(" + " OR ".join(f"ends_with(coalesce({col}, ''), '{s}')" for s in config.ALLOWED_SUFFIXES) + ")"


_AUDIT_CTE = f"""{_FIRST_CTE},
req AS (SELECT request_id, requested_at, coalesce({_email('email_input')}, '') AS email FROM access_requests),
audit AS (
  SELECT r.request_id, r.requested_at, r.email,
    CASE WHEN NOT {_suffix('r.email')} THEN 'invalid_domain'
         WHEN f.email IS NULL THEN 'not_authorized' ELSE 'granted' END AS outcome,
    CASE WHEN {_suffix('r.email')} AND f.email IS NOT NULL THEN f.name END AS name,
    CASE WHEN {_suffix('r.email')} AND f.email IS NOT NULL THEN f.role END AS role,
    CASE WHEN {_suffix('r.email')} AND f.email IS NOT NULL
         THEN (r.email = '{config.ADMIN_EMAIL}' OR coalesce(f.role = 'Admin', false)) END AS is_admin
  FROM req r LEFT JOIN first_row f ON f.email = r.email
)"""

ACCESS_AUDIT_SQL = f"WITH {_AUDIT_CTE} SELECT request_id, email, outcome, name, role, is_admin FROM audit"
ACCESS_CLASSIFY_SQL = f"WITH {_AUDIT_CTE} SELECT request_id, email, outcome, name, role FROM audit"
ADMIN_FLAG_SQL = f"WITH {_AUDIT_CTE} SELECT request_id, is_admin FROM audit WHERE outcome = 'granted'"
DENIED_ACCESS_REQUESTS_SQL = f"""WITH {_AUDIT_CTE}
SELECT email, count(*) AS attempts, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM audit WHERE outcome = 'not_authorized' GROUP BY email"""
ACCESS_OUTCOMES_DAILY_SQL = f"""WITH {_AUDIT_CTE}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, outcome, count(*) AS requests, count(DISTINCT email) AS addresses
FROM audit GROUP BY 1, 2"""

ROSTER_DUPLICATE_EMAILS_SQL = f"""WITH norm AS ({ROSTER_NORMALIZE_SQL})
SELECT email, count(*) AS entries, min(seq) AS first_seq, list_sort(list(seq))[2:] AS shadowed_seqs
FROM norm WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""

EFFECTIVE_ADMINS_SQL = f"""WITH {_FIRST_CTE}
SELECT email, seq, name, role,
  CASE WHEN email = '{config.ADMIN_EMAIL}' AND role = 'Admin' THEN 'both'
       WHEN email = '{config.ADMIN_EMAIL}' THEN 'address' ELSE 'role' END AS via
FROM first_row
WHERE {_suffix('email')} AND (email = '{config.ADMIN_EMAIL}' OR coalesce(role = 'Admin', false))"""

_INSERT_CTE = f"""
norm AS ({ROSTER_NORMALIZE_SQL}),
subs AS (SELECT submission_id, {_email('email')} AS email, {_strip('name')} AS name FROM roster_requests),
ok AS (
  SELECT * FROM subs WHERE coalesce(email, '') <> '' AND coalesce(name, '') <> ''
    AND email NOT IN (SELECT email FROM norm WHERE email IS NOT NULL)
),
winners AS (SELECT email, min(submission_id) AS submission_id FROM ok GROUP BY email),
added AS (
  SELECT submission_id,
    (SELECT coalesce(max(seq), 0) FROM roster_entries) + row_number() OVER (ORDER BY submission_id) AS seq
  FROM winners
),
decided AS (
  SELECT s.submission_id, s.email, s.name,
    CASE WHEN coalesce(s.email, '') = '' OR coalesce(s.name, '') = '' THEN 'incomplete'
         WHEN a.seq IS NOT NULL THEN 'added' ELSE 'exists' END AS outcome,
    CAST(a.seq AS BIGINT) AS seq
  FROM subs s LEFT JOIN added a USING (submission_id)
)"""

ROSTER_INSERT_OUTCOMES_SQL = f"WITH {_INSERT_CTE} SELECT * FROM decided"
ROSTER_INSERT_NEW_SQL = f"""WITH {_INSERT_CTE}
SELECT seq, email, name, role, added_date FROM norm
UNION ALL
SELECT seq, email, name, '{config.USER_ROLE}' AS role, current_date AS added_date FROM decided WHERE outcome = 'added'"""

ROSTER_SNAPSHOT_SQL = ROSTER_NORMALIZE_SQL

ROSTER_APPLY_EDITS_SQL = f"""WITH
batch AS (SELECT * FROM roster_changes WHERE batch_id = (SELECT min(batch_id) FROM roster_changes)),
eff AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY seq ORDER BY change_id DESC) = 1),
kept AS (
  SELECT r.seq,
    CASE WHEN e.action = 'update' THEN e.email ELSE r.email END AS email,
    CASE WHEN e.action = 'update' THEN e.name ELSE r.name END AS name,
    CASE WHEN e.action = 'update' THEN e.role ELSE r.role END AS role,
    r.added_date
  FROM roster_entries r LEFT JOIN eff e USING (seq)
  WHERE e.action IS NULL OR e.action <> 'delete'
),
ins AS (
  SELECT seq, email, name, role, CAST(timezone('UTC', changed_at) AS DATE) AS added_date FROM eff
  WHERE action = 'insert' AND seq NOT IN (SELECT seq FROM roster_entries)
),
out_ AS (SELECT * FROM kept UNION ALL SELECT * FROM ins)
SELECT seq, {_email('email')} AS email, {_strip('name')} AS name, role, added_date FROM out_"""

ACCESS_AUDIT_STREAM_SQL = ACCESS_AUDIT_SQL
LEDGER_AGING_REPORTS_SQL = REPORT_BUNDLE_SQL
LEDGER_STREAM_AGING_SQL = REPORT_BUNDLE_SQL
REPORT_TABLE_UPSERT_SQL = REPORT_BUNDLE_SQL

BY_QUERY = {
    "ledger_scan": LEDGER_SCAN_SQL,
    "null_tokens": NULL_TOKENS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "coerce_amount": COERCE_AMOUNT_SQL,
    "default_vendor_keys": DEFAULT_VENDOR_KEYS_SQL,
    "normalize_account": NORMALIZE_ACCOUNT_SQL,
    "ledger_clean": LEDGER_CLEAN_SQL,
    "as_of_date": AS_OF_DATE_SQL,
    "days_overdue": DAYS_OVERDUE_SQL,
    "aging_bucket": AGING_BUCKET_SQL,
    "attach_as_of": ATTACH_AS_OF_SQL,
    "ap_aging": AP_AGING_SQL,
    "prepayment_aging": PREPAYMENT_AGING_SQL,
    "debit_balances": DEBIT_BALANCES_SQL,
    "report_bundle": REPORT_BUNDLE_SQL,
    "filter_account_set": FILTER_ACCOUNT_SET_SQL,
    "filter_account": FILTER_ACCOUNT_SQL,
    "aging_pivot": AGING_PIVOT_SQL,
    "dense_buckets": DENSE_BUCKETS_SQL,
    "total_balance": TOTAL_BALANCE_SQL,
    "filter_positive_total": FILTER_POSITIVE_TOTAL_SQL,
    "convert_to_eur": CONVERT_TO_EUR_SQL,
    "round_thousands": ROUND_THOUSANDS_SQL,
    "unit_rows": UNIT_ROWS_SQL,
    "sort_by_balance": SORT_BY_BALANCE_SQL,
    "report_totals": REPORT_TOTALS_SQL,
    "format_amounts": FORMAT_AMOUNTS_SQL,
    "debit_balance_lines": DEBIT_BALANCE_LINES_SQL,
    "top_overdue_vendors": TOP_OVERDUE_VENDORS_SQL,
    "resolve_eur_rate": RESOLVE_EUR_RATE_SQL,
    "aging_summary": AGING_SUMMARY_SQL,
    "ledger_aging_summaries": LEDGER_AGING_SUMMARIES_SQL,
    "ledger_aging_reports": LEDGER_AGING_REPORTS_SQL,
    "report_sink": REPORT_SINK_SQL,
    "report_table_upsert": REPORT_TABLE_UPSERT_SQL,
    "coercion_audit": COERCION_AUDIT_SQL,
    "account_mapping_audit": ACCOUNT_MAPPING_AUDIT_SQL,
    "vendor_name_variants": VENDOR_NAME_VARIANTS_SQL,
    "repeated_line_audit": REPEATED_LINE_AUDIT_SQL,
    "supplier_number_variants": SUPPLIER_NUMBER_VARIANTS_SQL,
    "late_line_audit": LATE_LINE_AUDIT_SQL,
    "currency_consistency_audit": CURRENCY_CONSISTENCY_AUDIT_SQL,
    "aging_backfill_month_ends": AGING_BACKFILL_MONTH_ENDS_SQL,
    "aging_history": AGING_HISTORY_SQL,
    "current_company_aging": CURRENT_COMPANY_AGING_SQL,
    "group_vendor_exposure_eur": GROUP_VENDOR_EXPOSURE_EUR_SQL,
    "ledger_stream_aging": LEDGER_STREAM_AGING_SQL,
    "roster_normalize": ROSTER_NORMALIZE_SQL,
    "roster_snapshot": ROSTER_SNAPSHOT_SQL,
    "roster_insert_outcomes": ROSTER_INSERT_OUTCOMES_SQL,
    "roster_insert_new": ROSTER_INSERT_NEW_SQL,
    "roster_apply_edits": ROSTER_APPLY_EDITS_SQL,
    "roster_duplicate_emails": ROSTER_DUPLICATE_EMAILS_SQL,
    "effective_admins": EFFECTIVE_ADMINS_SQL,
    "access_audit": ACCESS_AUDIT_SQL,
    "access_classify": ACCESS_CLASSIFY_SQL,
    "admin_flag": ADMIN_FLAG_SQL,
    "denied_access_requests": DENIED_ACCESS_REQUESTS_SQL,
    "access_outcomes_daily": ACCESS_OUTCOMES_DAILY_SQL,
    "access_audit_stream": ACCESS_AUDIT_STREAM_SQL,
}
