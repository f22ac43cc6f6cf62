"""Session analytics: device share, concurrency limits, session duration, and account sharing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ritornello.functions.dates import term_covers, start_of_day
from ritornello.functions.numbers import coalesce_zero, percent, integer_divide
from ritornello.operators.graph import connected_components
from ritornello.operators.joins import lookup_join, union_all
from ritornello.operators.ordering import MAX, SUM, Timelines, last_row_per_key
from ritornello.operators.sizing import broadcast_catalog
from ritornello.operators.terms import TERM_ORDER
from ritornello.sources.files import materialize
from ritornello.sources.tables import Tables


def device_share(sessions: DataFrame) -> DataFrame:
    """Return the session count and percentage per device, largest first. Null devices form their own group."""
    share = percent(col("sessions"), _row_count(sessions), 2).cast("decimal(5,2)")
    device_counts = sessions.groupBy("device").agg(count("*").alias("sessions"))
    return device_counts.withColumn("share", share).orderBy(desc("sessions"), "device")


def find_session_heavy_hitters(
    sessions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find customers and IP addresses with at least `1 / share_denominator` of all sessions, using exact counts."""

    def count_sessions(kind: str, df: DataFrame, source_col: str) -> DataFrame:
        counts = df.groupBy(source_col).agg(count("*").alias("sessions"))
        return counts.select(
            lit(kind).alias("kind"),
            col(source_col).cast("string").alias("source"),
            "sessions",
        )

    source_counts = [
        count_sessions("customer", sessions, "customer_id"),
        count_sessions("address", _filter_nonempty_ip(sessions), "ip_address"),
    ]
    return union_all(source_counts).where(
        col("sessions") * share_denominator >= _row_count(sessions)
    )


def session_limits(tables: Tables) -> DataFrame:
    """Return `max_sessions` for each subscription with a known plan, regardless of status."""
    return tables.subscriptions.join(
        broadcast_catalog(tables.service_plans), "plan_id"
    ).select("subscription_id", "max_sessions")


def active_sessions(tables: Tables) -> DataFrame:
    """Count sessions flagged as active per customer and subscription, and compare the count with the plan limit."""
    active_df = tables.sessions.where(col("is_active"))
    counts = active_df.groupBy("customer_id", "subscription_id").agg(
        count("*").alias("active_sessions"), F.min("started_at").alias("oldest_start")
    )
    counts_with_limits = lookup_join(
        counts,
        session_limits(tables),
        ["subscription_id"],
        "left",
        spread_by=["customer_id"],
        sample_from=active_df,
    )
    return counts_with_limits.withColumn(
        "over_limit", col("active_sessions") > col("max_sessions")
    )


def has_duration() -> Column:
    """Check whether a session ends after it starts, or has no end time and is still active."""
    return (col("ended_at") > col("started_at")) | (
        col("ended_at").isNull() & col("is_active")
    )


def count_concurrent_sessions(
    sessions: DataFrame, sample_from: DataFrame | None = None, slices: int = 0
) -> DataFrame:
    """Add `running`, the subscription's number of concurrent sessions at each session's start.

    Uses a running sum over start and end events. On timestamp ties, ends sort first, then starts by session ID.
    Sessions with no duration are excluded, and `ended_at` and `is_active` are dropped.
    If all subscriptions are known to be hot keys, set `slices` to the range partition count to skip hot key sampling.
    """
    event_structs = array(
        struct(col("started_at").alias("moment"), lit(1).alias("step")),
        struct(col("ended_at").alias("moment"), lit(-1).alias("step")),
    )
    events = (
        sessions.where(has_duration())
        .select("*", inline(event_structs))
        .where(col("moment").isNotNull())
    )
    events = events.drop("started_at", "ended_at", "is_active")
    keys = ["subscription_id"]
    order_by = ["moment", "step", "session_id"]
    if slices:
        timelines = Timelines.in_slices(events, keys, order_by, slices)
    else:
        timelines = Timelines.of(events, keys, order_by, sample_from)
    return (
        timelines.with_earlier("others", SUM, col("step"))
        .rows()
        .where(col("step") == 1)
        .withColumns(
            {"started_at": col("moment"), "running": coalesce_zero("others") + 1}
        )
        .drop("moment", "step", "others")
    )


def concurrent_session_peaks(tables: Tables) -> DataFrame:
    """Return each subscription's peak session concurrency, when it was first reached, and the plan limit."""
    first_peak = F.min(struct((-col("running")).alias("rank"), "started_at"))
    intervals = tables.sessions.select(
        "subscription_id", "session_id", "started_at", "ended_at", "is_active"
    )
    return (
        count_concurrent_sessions(intervals, sample_from=tables.sessions)
        .groupBy("subscription_id")
        .agg(
            count("*").alias("sessions"),
            F.max("running").alias("peak_sessions"),
            first_peak["started_at"].alias("peak_at"),
        )
        .join(session_limits(tables), "subscription_id", "left")
        .withColumn("over_limit", col("peak_sessions") > col("max_sessions"))
    )


def session_daily_minutes(tables: Tables) -> DataFrame:
    """Return closed-session minutes and reported minutes per customer and UTC day. Session overlaps count once."""
    session_date = col("session_date")
    daily_intervals = (
        tables.sessions.where(col("ended_at") > col("started_at"))
        .withColumn(
            "session_date",
            explode(sequence(to_date("started_at"), to_date("ended_at"))),
        )
        .where(col("ended_at") > start_of_day(session_date))
        .select(
            "customer_id",
            "session_id",
            "session_date",
            greatest("started_at", start_of_day(session_date)).alias("begins"),
            least("ended_at", start_of_day(date_add(session_date, 1))).alias("ends"),
        )
    )
    # To avoid double-counting overlaps, sort by start and count only the time after all earlier intervals have ended.
    effective_start = greatest("begins", "covered_until")
    seconds = F.sum(
        when(col("ends") > effective_start, col("ends") - effective_start)
    ).cast("bigint")
    observed_df = (
        Timelines.of(
            daily_intervals,
            ["customer_id"],
            ["begins", "session_id"],
            sample_from=tables.sessions,
        )
        .with_earlier("covered_until", MAX, col("ends"))
        .rows()
        .groupBy("customer_id", "session_date")
        .agg(
            count("*").alias("sessions"),
            integer_divide(seconds, 60).cast("int").alias("session_minutes"),
        )
    )
    reported_df = tables.activity.groupBy(
        "customer_id", col("activity_date").alias("session_date")
    ).agg(F.sum("minutes").alias("reported_minutes"))
    # Use a sort-merge join: both sides are already partitioned by the join keys, so a broadcast only adds overhead.
    return observed_df.join(
        reported_df.hint("merge"), ["customer_id", "session_date"], "left"
    )


def audit_session_entitlements(tables: Tables) -> DataFrame:
    """Find sessions that use another customer's subscription or start outside the subscription term.

    Each row includes the customer's own subscription covering that date, if any.
    """
    subscriptions = tables.subscriptions.select(
        "subscription_id",
        col("customer_id").alias("owner_id"),
        "start_date",
        "end_date",
    )
    session_date = col("day")
    violation_type = when(col("owner_id") != col("customer_id"), "wrong_customer").when(
        ~term_covers(session_date), "outside_term"
    )
    violations = materialize(
        lookup_join(
            tables.sessions,
            subscriptions,
            ["subscription_id"],
            spread_by=["session_id"],
        )
        .withColumn("day", to_date("started_at"))
        .where(violation_type.isNotNull())
        .select(
            "session_id",
            "customer_id",
            "subscription_id",
            violation_type.alias("problem"),
            "day",
        )
    )
    # Look up the covering subscription once per customer and day, after deduplicating terms by date range.
    customer_days = violations.select("customer_id", "day").distinct()
    terms = tables.subscriptions.groupBy("customer_id", "start_date", "end_date").agg(
        F.max("subscription_id").alias("subscription_id")
    )
    candidates = lookup_join(
        terms,
        customer_days,
        ["customer_id"],
        where=term_covers(session_date),
        spread_by=["subscription_id"],
        sample_from=tables.subscriptions,
    )
    covering_terms = last_row_per_key(
        candidates.drop("end_date"), ["customer_id", "day"], TERM_ORDER
    ).select(
        "customer_id", "day", col("subscription_id").alias("covering_subscription_id")
    )
    return lookup_join(
        violations,
        covering_terms,
        ["customer_id", "day"],
        "left",
        spread_by=["session_id"],
    ).drop("day")


def find_shared_address_groups(
    sessions: DataFrame, max_household_size: int = 10
) -> DataFrame:
    """Group customers into connected components linked by shared household IP addresses.

    Addresses with more than `max_household_size` customers are assumed to be carrier or public IPs and are ignored.
    """
    customer_ips = materialize(sessions.select("ip_address", "customer_id").distinct())
    household_ips = (
        _filter_nonempty_ip(customer_ips)
        .groupBy("ip_address")
        .agg(
            count("*").alias("residents"), F.min("customer_id").alias("first_resident")
        )
        .where(col("residents").between(2, max_household_size))
    )
    # Link each customer to the household's lowest customer ID to keep the edge count linear in household size.
    edges = lookup_join(
        _filter_nonempty_ip(customer_ips),
        household_ips,
        ["ip_address"],
        spread_by=["customer_id"],
    )
    components = connected_components(
        edges.select(col("customer_id").alias("a"), col("first_resident").alias("b"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    customer_groups = lookup_join(
        components, groups, ["component"], spread_by=["node"]
    ).withColumnRenamed("node", "customer_id")
    return (
        customer_ips.select("customer_id")
        .distinct()
        .join(customer_groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _filter_nonempty_ip(df: DataFrame) -> DataFrame:
    return df.where(col("ip_address") != "")


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
