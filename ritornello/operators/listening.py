"""Listening time and active listener metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ritornello.functions.dates import (
    term_ends_on_or_after,
    month_label,
    month_start,
    window_start,
)
from ritornello.functions.numbers import coalesce_zero
from ritornello.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    approx_quantiles,
)
from ritornello.operators.joins import HotKeys, lookup_join, union_all
from ritornello.operators.retention import active_month_sets
from ritornello.operators.sizing import broadcast_catalog, repartition_bounded
from ritornello.operators.terms import coverage_spells, build_date_spine
from ritornello.params import RiskRules
from ritornello.sources.tables import Tables


def listening_totals(activity: DataFrame) -> DataFrame:
    """Compute total `minutes`, `activity_rows`, `avg_minutes` and distinct `active_days` per customer.

    The average is over existing rows: days with 0 minutes are included, and days with no row are not.
    """
    return activity.groupBy("customer_id").agg(
        F.sum("minutes").alias("minutes"),
        count("*").alias("activity_rows"),
        (F.sum("minutes") / count("*")).alias("avg_minutes"),
        count_distinct("activity_date").alias("active_days"),
    )


def daily_listening(activity: DataFrame) -> DataFrame:
    """Sum `minutes` and `activity_rows` per customer and day, partitioned by customer for a downstream window or join.

    Customers rarely have multiple rows per day, so pre-aggregation is only worth the extra shuffle for hot keys.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("minutes", "activity_rows")]
        return df.groupBy("customer_id", "activity_date").agg(*totals)

    rows = activity.select(
        "customer_id", "activity_date", "minutes", lit(1).alias("activity_rows")
    )
    if hot_keys := HotKeys.sampled_from(activity, ["customer_id"]):
        hot_rows, other_rows = hot_keys.split(rows)
        rows = union_all([other_rows, aggregate_daily(hot_rows)])
    return aggregate_daily(repartition_bounded(rows, ["customer_id"], activity.count()))


def listening_trend(activity: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Compute rolling average minutes per customer and activity date for the risk lookback and the preceding window.

    Both windows have the same length. `turned_low` flags days when the recent average is below the low-activity
    threshold and the earlier one isn't. Rows are aggregated by day first, so a window has at most one row per day.
    """
    daily_totals = daily_listening(activity)
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")

    def rolling_mean(end_offset: int) -> Column:
        frame = customer_window.rangeBetween(
            end_offset - rules.activity_days, end_offset
        )
        return F.sum("minutes").over(frame) / F.sum("activity_rows").over(frame)

    averages = daily_totals.withColumn("day_no", unix_date("activity_date")).select(
        "customer_id",
        "activity_date",
        rolling_mean(0).alias("recent_avg"),
        rolling_mean(-rules.activity_days - 1).alias("earlier_avg"),
    )
    turned_low = (col("recent_avg") < rules.low_minutes) & (
        col("earlier_avg") >= rules.low_minutes
    )
    return averages.withColumn("turned_low", coalesce(turned_low, lit(False)))


def daily_engagement(tables: Tables, as_of: date, days: int = 180) -> DataFrame:
    """Compute subscribers, subscribers who listened and their listening minutes per market and day up to `as_of`.

    The subscriber count is a running sum over coverage period starts and ends, which avoids exploding terms into days.
    """
    start_date = lit(window_start(as_of, days))
    coverage = (
        coverage_spells(
            tables.subscriptions.where(term_ends_on_or_after(start_date)), as_of
        )
        .join(tables.customers, "customer_id")
        .select(
            "customer_id",
            "market_id",
            greatest("spell_start", start_date).alias("spell_start"),
            "spell_end",
        )
    )
    subscriber_deltas = array(
        struct(col("spell_start").alias("report_date"), lit(1).alias("change")),
        struct(date_add("spell_end", 1).alias("report_date"), lit(-1).alias("change")),
    )
    daily_totals = daily_listening(
        tables.activity.where(
            (col("minutes") > 0) & col("activity_date").between(start_date, as_of)
        )
    )
    listening = daily_totals.withColumnsRenamed(
        {"customer_id": "listener_id", "activity_date": "report_date"}
    )
    is_subscribed = expr(
        "listener_id = customer_id AND report_date BETWEEN spell_start AND spell_end"
    )
    combined = union_all(
        [
            tables.markets.select(
                "market_id",
                explode(sequence(start_date, lit(as_of))).alias("report_date"),
            ),
            coverage.select("market_id", inline(subscriber_deltas)).where(
                col("report_date") <= as_of
            ),
            listening.join(coverage, is_subscribed).select(
                "market_id", "report_date", "minutes"
            ),
        ]
    )
    market_totals = combined.groupBy("market_id", "report_date").agg(
        F.sum("change").alias("change"),
        count("minutes").alias("listeners"),
        F.sum("minutes").alias("minutes"),
    )
    return market_totals.join(
        broadcast_catalog(tables.markets), "market_id", "left_semi"
    ).select(
        "market_id",
        "report_date",
        coalesce_zero(
            F.sum("change").over(Window.partitionBy("market_id").orderBy("report_date"))
        ).alias("subscribers"),
        "listeners",
        coalesce_zero("minutes").alias("minutes"),
    )


def approx_rolling_listeners(
    activity: DataFrame,
    as_of: date,
    days: int = 180,
    windows: tuple[int, ...] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct listeners over the rolling windows ending on each day up to `as_of`.

    The table is scanned once to build daily sketches, which are then merged for each window.
    """
    start_date = window_start(as_of, days)
    max_window = max(windows)
    in_date_range = col("activity_date").between(
        start_date - timedelta(days=max_window - 1), as_of
    )
    sketches = (
        activity.where((col("minutes") > 0) & in_date_range)
        .groupBy("activity_date")
        .agg(distinct_sketch("customer_id").alias("listeners"))
        .withColumn("age", explode(sequence(lit(0), lit(max_window - 1))))
        .select(
            date_add("activity_date", col("age")).alias("report_date"),
            "age",
            "listeners",
        )
        .where(col("report_date").between(start_date, as_of))
    )
    estimates = [
        estimate_distinct_count(when(col("age") < n, col("listeners"))).alias(
            f"listeners_{n}d"
        )
        for n in windows
    ]
    return (
        union_all([sketches, build_date_spine(activity.sparkSession, as_of, days)])
        .groupBy("report_date")
        .agg(*estimates)
    )


def approx_active_customers(tables: Tables, as_of: date) -> DataFrame:
    """Estimate customers who paid or listened in each month, quarter and year, per market and overall (null market)."""
    sketches = (
        active_month_sets(tables, as_of)
        .join(tables.customers, "customer_id")
        .withColumn("month", explode("months"))
        .groupBy("market_id", "month")
        .agg(distinct_sketch("customer_id").alias("customers"))
    )
    periods = array(
        month_label("month"),
        date_format("month", "yyyy-'Q'Q"),
        date_format("month", "yyyy"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupingSets([["period", "market_id"], ["period"]], "period", "market_id")
        .agg(estimate_distinct_count("customers").alias("active_customers"))
    )


def approx_listening_quantiles(
    tables: Tables, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Estimate quantiles of daily minutes per market and month, and count the rows below the low-activity threshold."""
    customer_markets = tables.customers.select("customer_id", "market_id")
    return (
        lookup_join(
            tables.activity,
            customer_markets,
            ["customer_id"],
            spread_by=["activity_id"],
        )
        .groupBy("market_id", month_start("activity_date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("minutes") < rules.low_minutes).alias("low_rows"),
            *approx_quantiles("minutes", (10, 25, 50, 90, 99)),
        )
        .withColumn("month", month_label("month"))
    )
