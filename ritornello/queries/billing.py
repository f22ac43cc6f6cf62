"""Pricing, billing and payment reports and jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.operators import billing, payments
from ritornello.plans.billing import (
    read_agreement_terms,
    append_terms,
    get_charges_table,
    write_royalty_statement,
    run_billing,
    get_statement_table,
)
from ritornello.plans.intake import get_intake_table
from ritornello.queries.defaults import CUTOFF, resolve_output_dir
from ritornello.schema import SUBSCRIPTIONS
from ritornello.sources.tables import load_tables


def localized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's list price and currency."""
    return billing.with_localized_prices(load_tables(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each plan and market combination has a price, along with its subscription count."""
    return billing.price_coverage(load_tables(spark, data_dir))


def geo_pricing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, royalty, margin and payment totals for each plan and market."""
    return billing.geo_pricing_report(load_tables(spark, data_dir))


def monthly_billing(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Compute the charges due on monthly plans without writing them."""
    return billing.generate_monthly_charges(localized_prices(spark, data_dir), as_of)


def annual_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charges due on annual plans without writing them."""
    return billing.generate_annual_charges(localized_prices(spark, data_dir))


def billing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF
) -> DataFrame:
    """Write the charges that are due but not yet billed, and return all charges with their royalty and margin."""
    charges_table = get_charges_table(spark, resolve_output_dir(spark, out_dir))
    run_billing(load_tables(spark, data_dir), as_of, charges_table)
    return charges_table.read().drop("charge_id")


def agreement_billing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF
) -> DataFrame:
    """Append agreement terms to the stored subscriptions, run billing, and return the charges with their lineage."""
    out_dir = resolve_output_dir(spark, out_dir)
    tables = load_tables(spark, out_dir, data_dir)
    subscriptions_table = get_intake_table(spark, out_dir, SUBSCRIPTIONS)
    subscriptions_table.start_from(tables.subscriptions)
    append_terms(tables, as_of, subscriptions_table)
    charges_table = get_charges_table(spark, out_dir)
    run_billing(
        tables.replace(subscriptions=subscriptions_table.read()), as_of, charges_table
    )
    charges_df = charges_table.read().join(
        read_agreement_terms(subscriptions_table), "subscription_id", "left"
    )
    lineage_columns = ["subscription_id", "charge_no", "agreement_id", "term_no"]
    return charges_df.select(
        *lineage_columns, *charges_df.drop("charge_id", *lineage_columns).columns
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Find unpaid charges, unexpected payments and amount mismatches per subscription and closed month."""
    return billing.reconcile_billing(load_tables(spark, data_dir), as_of)


def payment_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payment into royalty and operating margin."""
    payments_df = load_tables(spark, data_dir).payments.select(
        "payment_id", "currency", "gross_amount", "payment_status"
    )
    return billing.with_revenue_split(payments_df)


def royalty_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    month: date | None = None
) -> DataFrame:
    """Write the royalty statement for `month` (default: all complete months) and return the stored statement."""
    statement_table = get_statement_table(spark, resolve_output_dir(spark, out_dir))
    write_royalty_statement(
        load_tables(spark, data_dir),
        as_of,
        statement_table,
        None if month is None else [month],
    )
    return statement_table.read()


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment failure rates by month, market and payment method."""
    return payments.payment_failure_rates(load_tables(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with its consecutive failure count and the subscription's next successful payment."""
    return payments.failed_payment_recovery(load_tables(spark, data_dir).payments)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate successful payments (same subscription, date and amount) to refund."""
    return payments.find_duplicate_charges(load_tables(spark, data_dir).payments)
