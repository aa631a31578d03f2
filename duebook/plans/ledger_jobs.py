"""End-to-end ledger jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables (``ap_line_items`` and,
where needed, ``ap_uploads`` and ``currency_rates``) and returns a DataFrame. Jobs that
store results write under the shared work folder unless an output path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook import config
from duebook.operators import aging, allocation, audits, clean, history, payments, reports, summary, vendors
from duebook.session import bounded_broadcast, passing_tables, scratch_path, store
from duebook.sources import csv_export, sinks, tables
from duebook.sources.ledger import ledger_scan as scan


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, tables.table_path(data_dir, "ap_line_items"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.ledger_clean(raw_ledger(spark, data_dir))


def aged(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging.attach_as_of(cleaned(spark, data_dir))


def report_aged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-account rows aged for the reports (pre-aggregated when the as-of table is
    too large to broadcast)."""
    return aging.aged_for_reports(cleaned(spark, data_dir))


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# -- cleaning ---------------------------------------------------------------------------

def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line items: keys and the six aging columns exactly as stored."""
    return raw_ledger(spark, data_dir)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six aging columns with spreadsheet null markers as real nulls."""
    return clean.null_tokens(raw_ledger(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting and payment dates parsed with the default formats."""
    return clean.parse_dates(raw_ledger(spark, data_dir))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as decimals; text that is not a plain number counts as zero."""
    return clean.coerce_amount(raw_ledger(spark, data_dir))


def default_vendor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier and vendor name with defaults for missing values."""
    return clean.default_vendor_keys(raw_ledger(spark, data_dir))


def normalize_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """G/L accounts with float-like and zero-padded numbers normalised."""
    return clean.normalize_account(raw_ledger(spark, data_dir))


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ledger, base of every report."""
    return cleaned(spark, data_dir)


# -- aging --------------------------------------------------------------------------------

def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's as-of date: its latest valid posting date over all rows."""
    return aging.as_of_date(cleaned(spark, data_dir))


def days_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days each line item is past its payment date at its ledger's as-of date."""
    return aging.days_overdue(aged(spark, data_dir))


def aging_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overdue bucket of each line item."""
    return aging.aging_bucket(aged(spark, data_dir))


def attach_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aged ledger: cleaned rows with as-of date, days overdue and bucket."""
    return aged(spark, data_dir)


# -- reports ------------------------------------------------------------------------------

def ap_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and vendor line, payables and prepayments netted, by overdue bucket."""
    return reports.ap_aging(report_aged(spark, data_dir))


def prepayment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and vendor line, the aging of the prepayment account alone."""
    return reports.prepayment_aging(report_aged(spark, data_dir))


def debit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger, vendor lines with a positive payables balance."""
    return reports.debit_balances(report_aged(spark, data_dir))


def filter_account_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aged line items on either report account."""
    return reports.filter_account_set(aged(spark, data_dir))


def filter_account(spark: SparkSession, data_dir: str, account: str = config.PAYABLES_ACCOUNT) -> DataFrame:
    """Aged line items on one account (default: payables)."""
    return reports.filter_account(aged(spark, data_dir), account)


def aging_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and vendor line on the report accounts, the five bucket sums."""
    return reports.aging_pivot(reports.filter_account_set(report_aged(spark, data_dir)))


def dense_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket sums in long form: five rows per vendor line, zeros included."""
    return reports.dense_buckets(aging_pivot(spark, data_dir))


def total_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and vendor line on the report accounts, the sum of its five buckets."""
    pivot = reports.total_balance(aging_pivot(spark, data_dir))
    return pivot.select("ledger_id", "supplier", "vendor_name", "total_balance")


def filter_positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payables-account vendor lines kept only when their exact total is positive."""
    payables = reports.aging_report(report_aged(spark, data_dir), (config.PAYABLES_ACCOUNT,))
    return reports.filter_positive_total(payables)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three reports of every ledger, labelled and positioned."""
    return reports.report_bundle(report_aged(spark, data_dir))


def sort_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position of every report row, most owed first."""
    return reports.sort_by_balance(report_bundle(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact column totals of each report per ledger."""
    return reports.report_totals(reports.report_rows(report_aged(spark, data_dir)))


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with money as formatted text."""
    return reports.format_amounts(reports.report_rows(report_aged(spark, data_dir)))


def debit_balance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line items behind every debit-balance vendor line."""
    a = aged(spark, data_dir)
    return reports.debit_balance_lines(a, store(reports.debit_balances(a).select("ledger_id", "supplier", "vendor_name"), "debit-vendors"))


def top_overdue_vendors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per ledger, the k vendor lines owing the most beyond 90 days."""
    return reports.top_overdue_vendors(reports.ap_aging(report_aged(spark, data_dir)), k)


# -- summaries ----------------------------------------------------------------------------

def resolve_eur_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, its currency label and EUR rate."""
    return summary.resolve_eur_rate(
        tables.read_table(spark, data_dir, "ap_uploads"),
        tables.read_table(spark, data_dir, "currency_rates"),
    )


def convert_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact report totals per ledger converted to EUR at each upload's rate, unrounded."""
    return summary.report_totals_in_eur(reports.report_rows(report_aged(spark, data_dir)), resolve_eur_rate(spark, data_dir))


def round_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per ledger in thousands of local currency, each cell rounded half to even."""
    return summary.report_totals_in_thousands(reports.report_rows(report_aged(spark, data_dir)))


def unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's report totals as a local-currency row and a EUR row, in thousands."""
    return summary.ledger_summaries(reports.report_rows(report_aged(spark, data_dir)), resolve_eur_rate(spark, data_dir))


def aging_summary(spark: SparkSession, data_dir: str, ledger_id: int | None = None,
                  currency: str = config.DEFAULT_CURRENCY, eur_rate: float | None = None) -> DataFrame:
    """Two-row thousands summaries of one ledger's reports (default: the lowest ledger id)."""
    raw = raw_ledger(spark, data_dir)
    if ledger_id is None:
        ledger_id = raw.agg(F.min("ledger_id")).first()[0]
    one = raw.where(F.col("ledger_id") == F.lit(ledger_id))
    rows = reports.report_rows(aging.aged_for_reports(clean.ledger_clean(one)))
    return summary.aging_summary(rows, ledger_id, currency, eur_rate)


def ledger_aging_summaries(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Summaries of every ledger's reports with each upload's currency and rate, stored
    beside the reports of the run date."""
    run_date = run_date or _today()
    out_root = out_root or scratch_path(spark, "aging-runs")
    rows = reports.report_rows(report_aged(spark, data_dir))
    rates = resolve_eur_rate(spark, data_dir)
    sinks.write_summaries(summary.ledger_summaries(rows, rates), out_root, run_date)
    return sinks.read_summaries(spark, out_root, run_date)


def ledger_aging_reports(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                         out_root: str | None = None) -> DataFrame:
    """The batch job: clean, age per ledger, build the three reports, store them for the run
    date (replacing that run whole) and return them."""
    return report_sink(spark, data_dir, run_date, out_root).drop("run_stamp")


def aging_run(spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_root: str | None = None) -> DataFrame:
    """Store a run's reports and their summaries together, from one cleaning and ageing.

    Everything is computed before the run's folder is touched, and one write replaces it, so
    an error in between leaves no half of a run.
    """
    run_date = run_date or _today()
    out_root = out_root or scratch_path(spark, "aging-runs")
    with passing_tables(spark):
        bundle = store(report_bundle(spark, data_dir), "run-reports")
        rows = store(summary.run_rows(bundle, resolve_eur_rate(spark, data_dir)), "run")
        sinks.write_reports(rows, out_root, run_date, kind="runs")
    return sinks.read_whole_run(spark, out_root, run_date)


def report_sink(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                out_root: str | None = None) -> DataFrame:
    """Store the report bundle under the run stamp, partitioned by report, and read it back."""
    run_date = run_date or _today()
    out_root = out_root or scratch_path(spark, "report-sink")
    sinks.write_reports(report_bundle(spark, data_dir), out_root, run_date)
    return sinks.read_run(spark, out_root, run_date)


def report_export(spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_root: str | None = None) -> DataFrame:
    """Every ledger's reports as CSV files with headings and formatted amounts, read back."""
    run_date = run_date or _today()
    out_root = out_root or scratch_path(spark, "report-export")
    csv_export.write_export(report_bundle(spark, data_dir), out_root, run_date)
    return csv_export.read_export(spark, out_root, run_date)


def report_table_upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
                        table_path: str | None = None) -> DataFrame:
    """Build the stored report table from rows loaded before ``cutoff``, then replace the
    ledgers that received rows at or after it (default cutoff: the latest first-load time
    of any ledger, so the update has work to do)."""
    items = tables.read_table(spark, data_dir, "ap_line_items")
    if cutoff is None:
        cutoff = items.groupBy("ledger_id").agg(F.min("loaded_at").alias("t")).agg(F.max("t")).first()[0]
    table_path = table_path or scratch_path(spark, "report-table")
    return sinks.upsert_ledgers(spark, items, cutoff, table_path)


# -- audits and analytics -----------------------------------------------------------------

def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger, how many values cleaning defaulted, nulled or zeroed."""
    return audits.coercion_audit(raw_ledger(spark, data_dir))


def account_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw account spellings, what they normalise to and whether they reach a report."""
    return audits.account_mapping_audit(raw_ledger(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers appearing under more than one vendor name."""
    return audits.vendor_name_variants(cleaned(spark, data_dir))


def supplier_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric supplier numbers that differ only by leading zeros, for review."""
    return audits.supplier_number_variants(cleaned(spark, data_dir))


def vendor_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier numbers and vendor names grouped by the real vendor they belong to."""
    return vendors.vendor_entities(cleaned(spark, data_dir))


def zeroed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose amount counts as zero because of how it is written, with the amount meant."""
    return audits.zeroed_amounts(aging.attach_as_of(clean.ledger_clean(raw_ledger(spark, data_dir), carry=("amount_local",))))


def vendor_name_typos(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Vendor names that differ by a typo, with the suppliers that use them."""
    return vendors.vendor_name_typos(cleaned(spark, data_dir), max_edits)


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items delivered more than once."""
    return audits.repeated_line_audit(tables.read_table(spark, data_dir, "ap_line_items"))


def late_line_audit(spark: SparkSession, data_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Per ledger, how many rows landed well after its first rows."""
    return audits.late_line_audit(tables.read_table(spark, data_dir, "ap_line_items"), lateness_hours)


def currency_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each upload's currency matches the one its line items carry."""
    return audits.currency_consistency_audit(
        resolve_eur_rate(spark, data_dir), tables.read_table(spark, data_dir, "ap_line_items")
    )


def days_overdue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of days overdue per ledger in the AP scope."""
    return history.days_overdue_quantiles(aged(spark, data_dir))


def overdue_vendor_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vendor lines per ledger and bucket in the AP scope."""
    return history.overdue_vendor_count_approx(aged(spark, data_dir))


def aging_backfill_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP aging totals each ledger would have shown at every earlier month end."""
    return history.aging_backfill_month_ends(cleaned(spark, data_dir))


def aging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company code, each upload's AP aging total and its change from the one before."""
    clean_rows = cleaned(spark, data_dir)
    as_of = aging.as_of_date(clean_rows).checkpoint(eager=True)
    return history.aging_history(
        reports.report_totals(reports.report_rows(aging.aged_for_reports(clean_rows, as_of=as_of))),
        as_of,
        tables.read_table(spark, data_dir, "ap_uploads"),
    )


def open_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are new, cleared or changed between a company's successive uploads."""
    items = clean.ledger_clean(tables.read_table(spark, data_dir, "ap_line_items"), carry=("document_number",))
    return history.open_item_changes(items, store(aging_history(spark, data_dir), "aging-history"))


def _current_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_ledgers(tables.read_table(spark, data_dir, "ap_uploads")).checkpoint(eager=True)


def _current_items(spark: SparkSession, data_dir: str, current: DataFrame) -> DataFrame:
    """The cleaned line items of the current ledgers alone; older uploads are not aged."""
    keys = bounded_broadcast(current.select("ledger_id"))
    return clean.ledger_clean(raw_ledger(spark, data_dir).join(keys, "ledger_id", "left_semi"))


def current_company_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AP aging report of each company code's latest upload."""
    items = _current_items(spark, data_dir, _current_ledgers(spark, data_dir))
    return history.current_company_aging(
        tables.read_table(spark, data_dir, "ap_uploads"), reports.ap_aging(aging.aged_for_reports(items))
    )


def group_vendor_exposure_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-wide exposure per supplier in EUR across current ledgers."""
    return summary.group_vendor_exposure_eur(
        current_company_aging(spark, data_dir), resolve_eur_rate(spark, data_dir)
    )


# -- payment planning and review ------------------------------------------------------------

def stale_prepayments(spark: SparkSession, data_dir: str, threshold_days: int = 90) -> DataFrame:
    """Old prepayment lines with no payables activity of the same supplier since."""
    return payments.stale_prepayments(aged(spark, data_dir), threshold_days)


def prepayment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices each supplier's prepayments pay for, oldest first, and what stays open."""
    return allocation.prepayment_allocation(cleaned(spark, data_dir))


def cash_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, current payables that are overdue or fall due in each coming week."""
    current = _current_ledgers(spark, data_dir)
    return payments.cash_requirements(aging.attach_as_of(_current_items(spark, data_dir, current)), current, resolve_eur_rate(spark, data_dir))


def payment_proposal(spark: SparkSession, data_dir: str, days_ahead: int = 7) -> DataFrame:
    """The next payment run: each company's due invoices, what is left to pay, and which to hold back."""
    items, current = tables.read_table(spark, data_dir, "ap_line_items"), _current_ledgers(spark, data_dir)
    lines = items.drop("company_code").join(bounded_broadcast(current), "ledger_id")
    own = store(clean.ledger_clean(lines, carry=("company_code", "document_number")), "current-lines")
    debit = store(reports.debit_balances(aging.aged_for_reports(own)), "debit-balances")
    allocated = allocation.prepayment_allocation(own)
    return payments.payment_proposal(aging.attach_as_of(own), allocated, debit, duplicate_invoices(spark, data_dir), days_ahead)


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal amounts owed to one supplier under several documents of a company."""
    items = tables.read_table(spark, data_dir, "ap_line_items")
    return payments.duplicate_invoices(clean.ledger_clean(items, carry=("company_code", "document_number")))


def vendor_exposure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, how its AP aging total develops over a company's successive uploads."""
    clean_rows = cleaned(spark, data_dir)
    as_of = aging.as_of_date(clean_rows).checkpoint(eager=True)
    ap = reports.ap_aging(aging.aged_for_reports(clean_rows, as_of=as_of))
    return payments.vendor_exposure_trend(ap, as_of, tables.read_table(spark, data_dir, "ap_uploads"))
