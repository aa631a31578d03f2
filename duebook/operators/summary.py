"""Thousands summaries of the reports in local currency and in EUR, and the rates they use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.cleaning import strip_space
from duebook.functions.money import convert_to_eur, eur_thousands, round_thousands, thousands
from duebook.operators.reports import MONEY_COLUMNS
from duebook.session import bounded_broadcast

LEDGER = ("ledger_id",)
SUMMARY_VALUES = ("total",) + config.BUCKET_COLUMNS


def resolve_eur_rate(uploads: DataFrame, rates: DataFrame) -> DataFrame:
    """Per upload: currency label and local-units-per-EUR rate, with where the rate came from.

    The currency is trimmed and upper-cased, blank means the default currency. A positive
    given rate wins; a zero or negative one is invalid (null); a missing one takes the
    currency's default, or 1.00 for a code not in the list.
    """
    code = F.upper(strip_space(F.col("currency")))
    code = F.when(code.isNull() | (code == ""), F.lit(config.DEFAULT_CURRENCY)).otherwise(code)
    chosen = uploads.select("ledger_id", code.alias("currency"), F.col("eur_rate").alias("_given"))
    listed = bounded_broadcast(rates.select("currency", "default_eur_rate"), max_rows=10_000)
    joined = chosen.join(listed, "currency", "left")
    given = F.col("_given")
    rate = (
        F.when(given > 0, given)
        .when(given <= 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("default_eur_rate"), F.lit(config.FALLBACK_EUR_RATE)))
    )
    source = F.when(given > 0, "given").when(given <= 0, "invalid").otherwise("default")
    return joined.select(
        "ledger_id", "currency", rate.cast("double").alias("eur_rate"), source.alias("rate_source")
    )


def _totals(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    return rows.groupBy(*group).agg(
        F.sum("total_balance").alias("total"),
        *[F.sum(c).alias(c) for c in config.BUCKET_COLUMNS],
    )


def unit_rows(totals: DataFrame, group: Sequence[str], currency, eur_rate) -> DataFrame:
    """Expand each totals row (``total`` and the five buckets) into a ``local`` row in
    thousands of the ledger currency and an ``eur`` row in thousands of EUR."""
    local = F.struct(
        F.lit("local").alias("basis"),
        F.concat(F.lit("k"), currency).alias("unit"),
        *[thousands(F.col(c)).alias(c) for c in SUMMARY_VALUES],
    )
    eur = F.struct(
        F.lit("eur").alias("basis"),
        F.lit("kEUR").alias("unit"),
        *[eur_thousands(F.col(c), eur_rate).alias(c) for c in SUMMARY_VALUES],
    )
    return totals.select(*group, F.inline(F.array(local, eur)))


def aging_summary(bundle: DataFrame, ledger_id: int, currency: str = config.DEFAULT_CURRENCY,
                  eur_rate: float | None = None) -> DataFrame:
    """The two-row summary of each non-empty report of one ledger.

    ``eur_rate`` is in local units per EUR and defaults to the currency's offered rate; a
    rate of zero or less is refused.
    """
    if eur_rate is None:
        eur_rate = config.default_eur_rate(currency)
    if not eur_rate > 0:
        raise ValueError(f"EUR rate must be greater than 0, got {eur_rate}")
    rows = bundle.where(F.col("ledger_id") == F.lit(ledger_id))
    totals = _totals(rows, ["report"])
    out = unit_rows(totals, ["report"], F.lit(currency), F.lit(float(eur_rate)))
    return out.select("report", "basis", "unit", *SUMMARY_VALUES)


def with_rates(rows: DataFrame, rates: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Attach each ledger's ``currency`` and ``eur_rate`` (size-checked broadcast of the
    per-upload rate table); a ledger without one gets the default currency and its rate."""
    joined = rows.join(bounded_broadcast(rates.select(*ledger, "currency", "eur_rate")), list(ledger), "left")
    missing = F.col("currency").isNull()
    return joined.withColumns({
        "currency": F.when(missing, F.lit(config.DEFAULT_CURRENCY)).otherwise(F.col("currency")),
        "eur_rate": F.when(missing, F.lit(config.default_eur_rate(config.DEFAULT_CURRENCY))).otherwise(F.col("eur_rate")),
    })


def report_totals_in_eur(rows: DataFrame, rates: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Exact column totals per ledger and report converted to EUR, unrounded."""
    totals = with_rates(_totals(rows, [*ledger, "report"]), rates, ledger)
    return totals.select(*ledger, "report", "currency", "eur_rate",
                         *[convert_to_eur(F.col(c), F.col("eur_rate")).alias(f"{c}_eur") for c in SUMMARY_VALUES])


def report_totals_in_thousands(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Column totals per ledger and report in thousands of the ledger currency, each cell
    rounded half to even on its own."""
    totals = _totals(rows, [*ledger, "report"])
    return totals.select(*ledger, "report", *[round_thousands(F.col(c)).alias(c) for c in SUMMARY_VALUES])


def ledger_summaries(rows: DataFrame, rates: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Two-row summaries for every ledger and non-empty report, with each upload's rate.

    ``rates`` has one row per ledger (``currency``, ``eur_rate``); a ledger without one
    uses the default currency at its default rate.
    """
    joined = with_rates(_totals(rows, [*ledger, "report"]), rates, ledger)
    out = unit_rows(joined, [*ledger, "report"], F.col("currency"), F.col("eur_rate"))
    return out.select(*ledger, "report", "basis", "unit", *SUMMARY_VALUES)


def run_rows(bundle: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of a report bundle and, from these, their summaries, as one table.

    Summary cells are whole thousands; position 1 is the local row and 2 the EUR row.
    """
    none = F.lit(None).cast("string")
    details = bundle.select(F.lit("report").alias("section"), "ledger_id", "report", "position", "supplier", "vendor_name", none.alias("unit"), *MONEY_COLUMNS)
    cells = [F.col(c).cast(config.REPORT_MONEY_TYPE).alias(name) for c, name in zip((*config.BUCKET_COLUMNS, "total"), MONEY_COLUMNS)]
    position = F.when(F.col("basis") == "local", 1).otherwise(2).alias("position")
    return details.unionByName(ledger_summaries(bundle, rates).select(
        F.lit("summary").alias("section"), "ledger_id", "report", position, none.alias("supplier"), none.alias("vendor_name"), "unit", *cells))


def group_vendor_exposure_eur(current: DataFrame, rates: DataFrame) -> DataFrame:
    """Exposure per supplier in EUR across the current ledgers; no rounding.

    Ledgers with a null rate are left out. The rate table has one row per upload and is
    broadcast after a size check.
    """
    valid = rates.where(F.col("eur_rate").isNotNull()).select("ledger_id", "eur_rate")
    joined = current.join(bounded_broadcast(valid), "ledger_id", "inner")
    eur = {c: convert_to_eur(F.col(c), F.col("eur_rate")) for c in MONEY_COLUMNS}
    return joined.groupBy("supplier").agg(
        F.countDistinct("ledger_id").alias("ledgers"),
        *[F.sum(eur[c]).alias(f"{c}_eur") for c in config.BUCKET_COLUMNS],
        F.sum(eur["total_balance"]).alias("total_eur"),
    )
