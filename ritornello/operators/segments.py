"""Helpers for filtering a report by market and plan, or aggregating it for all segments at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit

from ritornello.operators.joins import prefilter_by_lookup, lookup_join
from ritornello.params import Segment
from ritornello.sources.tables import Tables

# Labels for reports that cover all markets or all plans.
ALL_MARKETS, ALL_PLANS = "GLOBAL", "TODOS"


def filter_by_market(df: DataFrame, segment: Segment) -> DataFrame:
    return (
        df
        if segment.market_id is None
        else df.where(col("market_id") == segment.market_id)
    )


def filter_by_plan(df: DataFrame, segment: Segment) -> DataFrame:
    return (
        df if segment.plan_id is None else df.where(col("plan_id") == segment.plan_id)
    )


def filter_by_segment(
    df: DataFrame, customers: DataFrame, segment: Segment, profile: Sequence[str] = ()
) -> DataFrame:
    """Filter to known customers in the segment, and add `market_id` and the `profile` columns.

    `df` must already be reduced to a few rows per customer; use `segment_subscriptions` for raw subscriptions.
    """
    market_customers = filter_by_market(customers, segment).select(
        "customer_id", "market_id", *profile
    )
    return filter_by_plan(df, segment).join(market_customers, "customer_id")


def prefilter_by_segment(df: DataFrame, tables: Tables, segment: Segment) -> DataFrame:
    """Drop most rows of customers outside the segment without a shuffle. Callers must still apply an exact filter."""
    if segment.market_id is not None:
        df = prefilter_by_lookup(
            df, filter_by_market(tables.customers, segment), ["customer_id"]
        )
    if segment.plan_id is not None:
        df = prefilter_by_lookup(
            df, filter_by_plan(tables.subscriptions, segment), ["customer_id"]
        )
    return df


def segment_subscriptions(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Return the subscriptions of known customers in the segment, with the customer's `market_id`."""
    market_customers = filter_by_market(tables.customers, segment).select(
        "customer_id", "market_id"
    )
    return lookup_join(
        filter_by_plan(tables.subscriptions, segment),
        market_customers,
        ["customer_id"],
        spread_by=["subscription_id"],
    )


def segment_labels(tables: Tables, segment: Segment) -> list[Column]:
    """Return the segment's `country` and `plan_name` label columns.

    An unset or unknown ID falls back to `ALL_MARKETS` or `ALL_PLANS`.
    """

    def lookup_label(
        table_name: str,
        key_col: str,
        key_value: int | None,
        label_col: str,
        default: str,
    ) -> Column:
        if key_value is None:
            return lit(default).alias(label_col)
        return coalesce(
            tables[table_name]
            .where(col(key_col) == key_value)
            .select(label_col)
            .scalar(),
            lit(default),
        ).alias(label_col)

    return [
        lookup_label("markets", "market_id", segment.market_id, "country", ALL_MARKETS),
        lookup_label(
            "service_plans", "plan_id", segment.plan_id, "plan_name", ALL_PLANS
        ),
    ]


def cube_by_segment(df: DataFrame, key_col: str) -> GroupedData:
    """Group by `key_col` with a cube over market and plan. A null `market_id` or `plan_id` means all values."""
    grouping_sets = [
        ["market_id", "plan_id", key_col],
        ["market_id", key_col],
        ["plan_id", key_col],
        [key_col],
    ]
    return df.groupingSets(grouping_sets, "market_id", "plan_id", key_col)
