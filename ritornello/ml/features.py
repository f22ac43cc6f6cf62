"""Features and labels for training the churn models."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit

from ritornello.functions.dates import term_covers
from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.joins import lookup_join
from ritornello.operators.listening import listening_totals
from ritornello.operators.payments import customer_payment_failures
from ritornello.operators.risk import filter_lookback
from ritornello.operators.terms import effective_end
from ritornello.schema import ACTIVE
from ritornello.sources.tables import Tables

FEATURES = ("age", "market_id", "tenure_days", "avg_minutes", "failed_payments")


def churn_label() -> Column:
    """Return a subscription's `churn` label: 0 if its status is active, else 1 (including trials and renewed terms)."""
    return (col("status") != ACTIVE).cast("int").alias("churn")


def build_churn_features(tables: Tables, as_of: date) -> DataFrame:
    """Build one example per subscription of a known customer, with its tenure and the customer's all-time behaviour.

    These features describe ended terms in hindsight. They leak data from after a term's end, so a model's score on them
    does not measure forecasting performance; use `build_forecast_examples` for that.
    """
    profiles = _with_behaviour_features(
        tables.customers, tables.activity, tables.payments, tables.subscriptions
    )
    return (
        lookup_join(
            tables.subscriptions,
            profiles,
            ["customer_id"],
            spread_by=["subscription_id"],
        )
        .withColumn("tenure_days", datediff(effective_end(as_of), "start_date"))
        .select("subscription_id", "customer_id", *FEATURES, churn_label())
    )


def build_forecast_examples(
    tables: Tables, as_of: date, lookback_days: int = 30, horizon_days: int = 30
) -> DataFrame:
    """Build one example per known customer subscribed on `as_of`, using point-in-time features.

    `churned` is 1 if none of the customer's terms covers the date `horizon_days` later.
    """
    subscribers = (
        tables.subscriptions.groupBy("customer_id")
        .agg(
            bool_or(term_covers(lit(as_of))).alias("subscribed"),
            datediff(lit(as_of), F.min("start_date")).alias("tenure_days"),
            (~bool_or(term_covers(lit(as_of + timedelta(days=horizon_days)))))
            .cast("int")
            .alias("churned"),
        )
        .where(col("subscribed"))
    )
    activity = filter_lookback(
        tables.by_period("activity"),
        "activity_date",
        as_of,
        lookback_days,
        point_in_time=True,
    )
    payments = filter_lookback(
        tables.by_period("payments"),
        "payment_date",
        as_of,
        lookback_days,
        point_in_time=True,
    )
    profiles = _with_behaviour_features(
        tables.customers, activity, payments, tables.subscriptions
    )
    return subscribers.join(profiles, "customer_id").select(
        "customer_id", *FEATURES, "churned"
    )


def _with_behaviour_features(
    customers: DataFrame,
    activity: DataFrame,
    payments: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    return (
        customers.join(listening_totals(activity), "customer_id", "left")
        .join(customer_payment_failures(payments, subscriptions), "customer_id", "left")
        .select(
            "customer_id",
            "age",
            "market_id",
            coalesce_zero("avg_minutes").alias("avg_minutes"),
            coalesce_zero("failed_payments").alias("failed_payments"),
        )
    )
