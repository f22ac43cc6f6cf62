"""Historical customer lifetime value (LTV): revenue to date, not a forecast.

Customers who never paid are included, refunds are excluded, and amounts are summed in their original currency. No
exchange rates are applied, so totals are most meaningful within a single market.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence, struct

from ritornello.functions.dates import (
    last_closed_month_end,
    month_diff,
    month_label,
    month_start,
)
from ritornello.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    coalesce_zero,
    rounded_mean,
)
from ritornello.functions.sketches import approx_quantiles
from ritornello.operators.joins import lookup_join
from ritornello.operators.payments import has_status, owners, subscription_revenue
from ritornello.operators.retention import cohort_members
from ritornello.operators.segments import cube_by_segment, filter_by_segment
from ritornello.operators.sizing import broadcast_catalog
from ritornello.operators.terms import TERM_ORDER
from ritornello.params import Segment
from ritornello.schema import SUCCEEDED
from ritornello.sources.tables import Tables


def customer_lifetime_value(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Return each subscriber's cohort, first plan, term count and successful payment totals."""
    return _compute_customer_ltv(tables, segment).select(
        "customer_id",
        "market_id",
        month_label("cohort").alias("cohort"),
        col("plan_id").alias("first_plan_id"),
        "terms",
        "paid_count",
        "revenue",
        "last_paid",
    )


def cohort_ltv(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Compute the customer count, revenue and average LTV for each cohort."""
    return _aggregate_by_cohort(
        _compute_customer_ltv(tables, segment).groupBy("cohort")
    ).orderBy("cohort")


def cohort_ltv_by_currency(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Compute `cohort_ltv` per market currency (null if unknown) to avoid summing across currencies."""
    customer_ltv = _compute_customer_ltv(tables, segment).join(
        broadcast_catalog(tables.markets), "market_id", "left"
    )
    return _aggregate_by_cohort(customer_ltv.groupBy("currency", "cohort")).orderBy(
        "currency", "cohort"
    )


def ltv_by_segment(tables: Tables) -> DataFrame:
    """Compute `cohort_ltv` for every market and first-plan filter in one pass over the tables."""
    return _aggregate_by_cohort(
        cube_by_segment(_compute_customer_ltv(tables, Segment()), "cohort")
    )


def approx_ltv_quantiles(tables: Tables) -> DataFrame:
    """Estimate LTV quantiles per market and first plan, since the mean alone hides the distribution."""
    groups = _compute_customer_ltv(tables, Segment()).groupBy("market_id", "plan_id")
    return groups.agg(
        count("*").alias("customers"), *approx_quantiles("revenue", (25, 50, 75, 95))
    )


def ltv_curve(tables: Tables, as_of: date) -> DataFrame:
    """Compute cumulative revenue per customer for each market and cohort over closed months."""
    cutoff = last_closed_month_end(as_of)
    cohort_keys = ["market_id", "cohort"]
    members = cohort_members(tables, as_of).select("customer_id", *cohort_keys)
    terms = lookup_join(
        owners(tables.subscriptions),
        members,
        ["customer_id"],
        spread_by=["subscription_id"],
    )
    successful_payments = tables.payments.where(
        has_status(SUCCEEDED) & (col("payment_date") <= cutoff)
    )
    revenue = (
        lookup_join(
            successful_payments, terms, ["subscription_id"], spread_by=["payment_id"]
        )
        .groupBy(
            *cohort_keys,
            greatest(month_diff("cohort", "payment_date"), lit(0)).alias("month_offset")
        )
        .agg(F.sum("gross_amount").alias("revenue"))
    )
    month_spine = (
        members.groupBy(*cohort_keys)
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "month_offset", explode(sequence(lit(0), month_diff("cohort", lit(cutoff))))
        )
    )
    running_total = coalesce_zero(
        F.sum("revenue").over(Window.partitionBy(*cohort_keys).orderBy("month_offset"))
    ).cast(TOTAL_TYPE)
    return (
        month_spine.join(revenue, [*cohort_keys, "month_offset"], "left")
        .withColumn("cumulative_revenue", running_total)
        .select(
            "market_id",
            month_label("cohort").alias("cohort"),
            "month_offset",
            "cohort_size",
            coalesce_zero("revenue").cast(TOTAL_TYPE).alias("revenue"),
            "cumulative_revenue",
            _mean_per_customer("cumulative_revenue").alias("cumulative_ltv"),
        )
    )


def _compute_customer_ltv(tables: Tables, segment: Segment) -> DataFrame:
    first_term = F.min(struct(*TERM_ORDER, "plan_id"))
    customer_ltv = (
        tables.subscriptions.join(
            subscription_revenue(tables.payments), "subscription_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            month_start(first_term["start_date"]).alias("cohort"),
            first_term["plan_id"].alias("plan_id"),
            count("*").alias("terms"),
            coalesce_zero(F.sum("paid_count")).alias("paid_count"),
            sum_amounts("revenue").alias("revenue"),
            F.max("last_paid").alias("last_paid"),
        )
    )
    return filter_by_segment(customer_ltv, tables.customers, segment)


def _aggregate_by_cohort(customers: GroupedData) -> DataFrame:
    totals = customers.agg(
        count("*").alias("cohort_size"), sum_amounts("revenue").alias("revenue")
    )
    return totals.withColumns(
        {"cohort": month_label("cohort"), "avg_ltv": _mean_per_customer("revenue")}
    )


def _mean_per_customer(total_col: str) -> Column:
    return rounded_mean(col(total_col), col("cohort_size"), TOTAL_TYPE)
