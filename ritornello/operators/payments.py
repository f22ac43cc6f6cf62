"""Payment aggregations: revenue per subscription and customer, monthly royalty statements, and failure metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    struct,
    when,
)

from ritornello.functions.dates import last_closed_month_end, month_label, month_start
from ritornello.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    coalesce_zero,
    rounded_mean,
)
from ritornello.operators.billing import with_revenue_split
from ritornello.operators.joins import lookup_join, selective_join
from ritornello.operators.ordering import MAX, MIN, SUM, Timelines
from ritornello.operators.segments import segment_subscriptions
from ritornello.operators.sizing import broadcast_catalog
from ritornello.params import BillingRules
from ritornello.schema import FAILED, REFUNDED, SUCCEEDED
from ritornello.sources.files import materialize
from ritornello.sources.tables import Tables

MRR_TYPE = "decimal(14,6)"


def has_status(*statuses: str) -> Column:
    """Check whether `payment_status` exactly matches one of `statuses`."""
    return col("payment_status").isin(*statuses)


def owners(subscriptions: DataFrame) -> DataFrame:
    """Return the subscription-to-customer mapping, needed because payments have no `customer_id`."""
    return subscriptions.select("subscription_id", "customer_id")


def subscription_revenue(payments: DataFrame) -> DataFrame:
    """Return the count, total and latest date of successful payments per subscription.

    Refunds are excluded rather than subtracted.
    """
    return (
        payments.where(has_status(SUCCEEDED))
        .groupBy("subscription_id")
        .agg(
            count("*").alias("paid_count"),
            F.sum("gross_amount").alias("revenue"),
            F.max("payment_date").alias("last_paid"),
        )
    )


def with_mrr(
    subscriptions: DataFrame, payments: DataFrame, annual_plans: Sequence[int] = ()
) -> DataFrame:
    """Add monthly recurring revenue (`mrr`): the subscription's mean successful payment, or 0 if it has none.

    Payments are divided by 12 for plans in `annual_plans` and counted in full otherwise. Currencies aren't converted.
    """
    months_paid = col("paid_count") * when(
        col("plan_id").isin(*annual_plans), 12
    ).otherwise(1)
    mrr = coalesce_zero(rounded_mean(col("revenue"), months_paid, MRR_TYPE)).cast(
        MRR_TYPE
    )
    revenue_df = subscriptions.join(
        subscription_revenue(payments), "subscription_id", "left"
    )
    return revenue_df.select(*subscriptions.columns, mrr.alias("mrr"))


def customer_revenue(tables: Tables) -> DataFrame:
    """Sum each paying customer's successful payments across all their subscriptions."""
    revenue_df = subscription_revenue(tables.payments).join(
        owners(tables.subscriptions), "subscription_id"
    )
    return revenue_df.groupBy("customer_id").agg(
        sum_amounts("revenue").alias("revenue")
    )


def customer_payment_failures(
    payments: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each customer's failed payment count and first and last failure dates across all subscriptions."""
    failures = (
        payments.where(has_status(FAILED))
        .groupBy("subscription_id")
        .agg(
            count("*").alias("failed_payments"),
            F.min("payment_date").alias("first_failed"),
            F.max("payment_date").alias("last_failed"),
        )
    )
    customer_failures = failures.join(owners(subscriptions), "subscription_id")
    return customer_failures.groupBy("customer_id").agg(
        F.sum("failed_payments").alias("failed_payments"),
        F.min("first_failed").alias("first_failed"),
        F.max("last_failed").alias("last_failed"),
    )


def earnings_aggregates() -> list[Column]:
    """Build the `gross_revenue`, `royalty` and `margin` sums over successful payments.

    The input must already have the revenue split columns.
    """
    source_cols = {
        "gross_revenue": "gross_amount",
        "royalty": "royalty",
        "margin": "margin",
    }
    return [
        sum_amounts(when(has_status(SUCCEEDED), col(source))).alias(name)
        for name, source in source_cols.items()
    ]


def royalty_statement(
    payments: DataFrame, as_of: date, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return revenue, royalty, margin and refund totals per closed month and currency.

    `rounding_gap` is the rounding error accumulated by splitting each payment individually.
    """
    booked_payments = payments.where(
        has_status(SUCCEEDED, REFUNDED)
        & (col("payment_date") <= last_closed_month_end(as_of))
    )
    return (
        with_revenue_split(booked_payments, rules)
        .groupBy(month_start("payment_date").alias("month"), "currency")
        .agg(
            count_if(has_status(SUCCEEDED)).alias("paid_count"),
            *earnings_aggregates(),
            sum_amounts(when(has_status(REFUNDED), col("gross_amount"))).alias(
                "refunded"
            ),
        )
        .select(
            month_label("month").alias("month"),
            "currency",
            "paid_count",
            "gross_revenue",
            "royalty",
            "margin",
            (col("royalty") + col("margin") - col("gross_revenue"))
            .cast(TOTAL_TYPE)
            .alias("rounding_gap"),
            "refunded",
        )
    )


def payment_failure_rates(tables: Tables) -> DataFrame:
    """Return the payment failure rate and number of affected customers by month, market and payment method."""
    subscription_owners = segment_subscriptions(tables).select(
        "subscription_id", "customer_id", "market_id"
    )
    counts = (
        lookup_join(
            tables.payments,
            subscription_owners,
            ["subscription_id"],
            spread_by=["payment_id"],
        )
        .groupBy(month_start("payment_date").alias("month"), "market_id", "method_id")
        .agg(
            count("*").alias("attempts"),
            count_if(has_status(FAILED)).alias("failures"),
            count_distinct(when(has_status(FAILED), col("customer_id"))).alias(
                "customers_hit"
            ),
        )
    )
    return counts.join(
        broadcast_catalog(tables.payment_methods), "method_id", "left"
    ).select(
        month_label("month").alias("month"),
        "market_id",
        "method_id",
        "method_name",
        "attempts",
        "failures",
        (col("failures") / col("attempts")).alias("failure_rate"),
        "customers_hit",
    )


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """Return each failed payment with its consecutive failure count and the subscription's next successful payment."""
    order_by = ["payment_date", "payment_id"]
    is_failed = col("failed")
    attempts = payments.where(has_status(FAILED, SUCCEEDED)).select(
        "subscription_id", *order_by, has_status(FAILED).alias("failed")
    )
    attempts_with_recovery = (
        Timelines.of(attempts, ["subscription_id"], order_by, sample_from=payments)
        .with_earlier("failures", SUM, is_failed.cast("bigint"))
        .with_earlier(
            "failures_at_last_success", MAX, when(~is_failed, col("failures"))
        )
        .with_later("recovery", MIN, when(~is_failed, struct(*order_by)))
        .rows()
    )
    return attempts_with_recovery.where(is_failed).select(
        "payment_id",
        "subscription_id",
        "payment_date",
        (
            coalesce_zero("failures") - coalesce_zero("failures_at_last_success") + 1
        ).alias("failure_no"),
        col("recovery.payment_id").alias("recovered_by"),
        datediff("recovery.payment_date", "payment_date").alias("days_to_recover"),
    )


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find duplicate successful payments by subscription, date, currency and amount.

    The payment with the lowest ID in each group is treated as the original and excluded.
    """
    charge_keys = ["subscription_id", "payment_date", "currency", "gross_amount"]
    successful_payments = payments.where(has_status(SUCCEEDED)).select(
        "payment_id", *charge_keys
    )
    charge_counts = successful_payments.groupBy(*charge_keys).agg(
        F.min("payment_id").alias("original_payment_id"), count("*").alias("copies")
    )
    duplicate_groups = materialize(charge_counts.where(col("copies") > 1))
    is_duplicate = col("payment_id") != col("original_payment_id")
    duplicates = selective_join(
        successful_payments,
        duplicate_groups,
        charge_keys,
        where=is_duplicate,
        spread_by=["payment_id"],
    )
    return duplicates.select(
        "payment_id", "original_payment_id", *charge_keys, "copies"
    )
