"""Cohort retention based on payment and listening activity in the months after a customer's first subscription.

Cohorts and activity only include months that are complete as of the cutoff date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    transform,
    when,
)

from ritornello.functions.dates import (
    last_closed_month_end,
    month_diff,
    month_label,
    month_start,
)
from ritornello.functions.numbers import format_percent
from ritornello.operators.joins import lookup_join, union_all
from ritornello.operators.payments import has_status, owners
from ritornello.operators.segments import (
    cube_by_segment,
    filter_by_segment,
    prefilter_by_segment,
    segment_labels,
)
from ritornello.operators.terms import get_first_subscription
from ritornello.params import Segment
from ritornello.schema import SUCCEEDED
from ritornello.sources.tables import Tables

# Retention matrix values for month 0, and for months that are incomplete or have no active customers.
WHOLE_COHORT, EMPTY_CELL = "100.0%", "—"


def cohort_members(
    tables: Tables, as_of: date, segment: Segment = Segment()
) -> DataFrame:
    """Return customers in completed cohorts with their `cohort`, `market_id` and first `plan_id`."""
    started_subscriptions = tables.subscriptions.where(
        col("start_date") <= last_closed_month_end(as_of)
    )
    return filter_by_segment(
        get_first_subscription(started_subscriptions), tables.customers, segment
    )


def cohort_sizes(
    tables: Tables, as_of: date, segment: Segment = Segment()
) -> DataFrame:
    """Count the customers in each completed cohort."""
    sizes = (
        cohort_members(tables, as_of, segment)
        .groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
    )
    return sizes.withColumn("cohort", month_label("cohort")).orderBy("cohort")


def activity_signals(tables: Tables, as_of: date) -> DataFrame:
    """Return the customer and month of each successful payment (`paid` true) and listening day (`paid` false)."""
    period_end = last_closed_month_end(as_of)
    payments = tables.payments.where(
        has_status(SUCCEEDED) & (col("payment_date") <= period_end)
    )
    payment_events = lookup_join(
        payments,
        owners(tables.subscriptions),
        ["subscription_id"],
        spread_by=["payment_id"],
    )
    listening_events = tables.activity.where(
        (col("minutes") > 0) & (col("activity_date") <= period_end)
    )
    return union_all(
        [
            payment_events.select(
                "customer_id",
                month_start("payment_date").alias("month"),
                lit(True).alias("paid"),
            ),
            listening_events.select(
                "customer_id",
                month_start("activity_date").alias("month"),
                lit(False).alias("paid"),
            ),
        ]
    )


def active_months(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per customer and active month, with `paid` and `listened` flags."""
    grouped = activity_signals(tables, as_of).groupBy("customer_id", "month")
    monthly_flags = grouped.agg(
        bool_or("paid").alias("paid"), bool_or(~col("paid")).alias("listened")
    )
    return monthly_flags.withColumn("month", month_label("month"))


def active_month_sets(tables: Tables, as_of: date) -> DataFrame:
    """Return each customer's set of active `months`. Its size is bounded by the number of calendar months."""
    return _collect_active_months(activity_signals(tables, as_of))


def cohort_activity(
    tables: Tables, as_of: date, segment: Segment = Segment()
) -> DataFrame:
    """Count active customers per cohort and month offset. Activity before the cohort month counts as month 0."""
    offsets = transform(
        "months", lambda month: greatest(month_diff("cohort", month), lit(0))
    )
    # Add a null offset for every member to compute the cohort size in the same pass.
    offsets_with_null = array_union(
        coalesce(offsets, array()), array(lit(None).cast("int"))
    )
    counts = (
        _get_members_with_active_months(tables, as_of, segment)
        .select("cohort", explode(offsets_with_null).alias("month_offset"))
        .groupBy("cohort", "month_offset")
        .count()
    )
    return counts.select(
        month_label("cohort").alias("cohort"),
        "month_offset",
        F.max("count").over(Window.partitionBy("cohort")).alias("cohort_size"),
        col("count").alias("active_customers"),
    ).where(col("month_offset").isNotNull())


def retention_matrix(
    tables: Tables, as_of: date, segment: Segment = Segment(), horizon: int = 6
) -> DataFrame:
    """Return one row per cohort with its retention in each of the next `horizon` months as a percentage string."""

    def format_cell(offset: int) -> Column:
        active_count = col(f"month_{offset}")
        return when(
            active_count > 0, format_percent(active_count, col("cohort_size"), 1)
        ).otherwise(EMPTY_CELL)

    counts = (
        _get_members_with_active_months(tables, as_of, segment)
        .groupBy("cohort")
        .agg(*_retention_aggregates(horizon))
    )
    return counts.select(
        month_label("cohort").alias("cohort"),
        *segment_labels(tables, segment),
        "cohort_size",
        lit(WHOLE_COHORT).alias("month_0"),
        *(
            format_cell(offset).alias(f"month_{offset}")
            for offset in range(1, horizon + 1)
        ),
    ).orderBy("cohort")


def retention_by_segment(tables: Tables, as_of: date, horizon: int = 6) -> DataFrame:
    """Compute long-format retention for every market and first-plan segment in a single pass over the tables."""
    grouped = _get_members_with_active_months(tables, as_of, Segment()).groupBy(
        "market_id", "plan_id", "cohort"
    )
    segments = cube_by_segment(
        grouped.agg(*_retention_aggregates(horizon)), "cohort"
    ).agg(
        F.sum("cohort_size").alias("cohort_size"),
        array([F.sum(f"month_{offset}") for offset in range(1, horizon + 1)]).alias(
            "retained"
        ),
    )
    return (
        segments.select(
            "*", posexplode("retained").alias("position", "active_customers")
        )
        .withColumn("month_offset", col("position") + 1)
        .where(
            add_months("cohort", col("month_offset")) <= last_closed_month_end(as_of)
        )
        .select(
            "market_id",
            "plan_id",
            month_label("cohort").alias("cohort"),
            "month_offset",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
        )
    )


def _get_members_with_active_months(
    tables: Tables, as_of: date, segment: Segment
) -> DataFrame:
    """Return cohort members with their active `months`, which is null for members who were never active."""
    months = _collect_active_months(
        prefilter_by_segment(activity_signals(tables, as_of), tables, segment)
    )
    return cohort_members(tables, as_of, segment).join(months, "customer_id", "left")


def _collect_active_months(signals: DataFrame) -> DataFrame:
    return signals.groupBy("customer_id").agg(collect_set("month").alias("months"))


def _retention_aggregates(horizon: int) -> list[Column]:
    """Build aggregates for `cohort_size` and `month_N`, the count of members active N months after the cohort month."""
    active_counts = [
        count_if(array_contains("months", add_months("cohort", offset))).alias(
            f"month_{offset}"
        )
        for offset in range(1, horizon + 1)
    ]
    return [count("*").alias("cohort_size"), *active_counts]
