"""Generate subscription terms, select one per customer, and analyze coverage and renewals over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    product,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ritornello.functions.dates import (
    ascending,
    term_covers,
    term_ends_on_or_after,
    month_start,
    window_start,
)
from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.joins import lookup_join
from ritornello.operators.ordering import (
    MAX,
    Timelines,
    first_row_per_key,
    last_row_per_key,
)
from ritornello.operators.sizing import repartition_small_input
from ritornello.schema import ACTIVE, CANCELLED
from ritornello.sources.tables import Tables

TERM_ORDER = ("start_date", "subscription_id")
"""Sort columns that order a customer's terms chronologically."""


def expand_renewals(agreements_df: DataFrame) -> DataFrame:
    """Expand each agreement into consecutive terms, stopping before the first null or non-positive term length.

    A term's end date is its start date plus its length in months, clamped to month end; the next starts a day later.
    Clamping affects later terms, so dates must be computed sequentially rather than from a running sum of months.
    """
    first_invalid_position = array_position(
        transform("term_months", lambda months: coalesce_zero(months) <= 0), True
    )
    term_lengths = when(
        first_invalid_position > 0,
        F.slice("term_months", 1, first_invalid_position - 1),
    ).otherwise(col("term_months"))
    start_dates = aggregate(
        "months",
        array("first_start"),
        lambda acc, months: array_append(
            acc, date_add(add_months(element_at(acc, -1), months), 1)
        ),
    )
    schedules_df = (
        repartition_small_input(agreements_df, "agreement_id")
        .withColumn("months", term_lengths)
        .withColumn("start_date", F.slice(start_dates, 1, size("months")))
    )
    terms_df = schedules_df.select(
        "agreement_id",
        "customer_id",
        "plan_id",
        size("months").alias("planned_terms"),
        posexplode(arrays_zip("months", "start_date")).alias("position", "term"),
    )
    return terms_df.select(
        "agreement_id",
        (col("position") + 1).alias("term_no"),
        "term.months",
        "term.start_date",
        add_months("term.start_date", col("term.months")).alias("end_date"),
        "customer_id",
        "plan_id",
        "planned_terms",
    )


def with_subscription_status(terms_df: DataFrame, as_of: date) -> DataFrame:
    """Return the terms from `expand_renewals` that have started by `as_of`, with their status on that date.

    An agreement's final term is active, with a null end date, until its planned end. All other terms are marked
    cancelled and keep their planned end date.
    """
    is_open = (col("term_no") == col("planned_terms")) & (col("end_date") > as_of)
    return terms_df.where(col("start_date") <= as_of).select(
        "agreement_id",
        "term_no",
        "customer_id",
        "plan_id",
        "start_date",
        when(~is_open, col("end_date")).alias("end_date"),
        when(is_open, ACTIVE).otherwise(CANCELLED).alias("status"),
    )


def effective_end(as_of: date) -> Column:
    """Return a term's end date, or `as_of` if it is open-ended."""
    return coalesce("end_date", lit(as_of))


def is_current(as_of: date) -> Column:
    """Return whether a term has active status and hasn't ended before `as_of`."""
    return (col("status") == ACTIVE) & term_ends_on_or_after(as_of)


def get_first_subscription(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's earliest term of any status. `cohort` is its start month, regardless of signup date."""
    terms_df = subscriptions.select("customer_id", *TERM_ORDER, "plan_id")
    return first_row_per_key(terms_df, ["customer_id"], TERM_ORDER).withColumn(
        "cohort", month_start("start_date")
    )


def current_subscription(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's most recently started term that satisfies `is_current`, which excludes trials."""
    return last_row_per_key(
        subscriptions.where(is_current(as_of)).drop("status"),
        ["customer_id"],
        TERM_ORDER,
    )


def covering_subscription(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return each customer's most recently started term that covers `day`, regardless of its current status."""
    return last_row_per_key(
        subscriptions.where(term_covers(lit(day))).drop("status"),
        ["customer_id"],
        TERM_ORDER,
    )


def get_latest_subscription(tables: Tables, as_of: date) -> DataFrame:
    """Return each known customer's most recently recorded term (highest ID) with its effective end date."""
    terms_df = tables.subscriptions.select(
        "customer_id", *TERM_ORDER, effective_end(as_of).alias("effective_end")
    )
    return last_row_per_key(terms_df, ["customer_id"], ["subscription_id"]).join(
        tables.customers, "customer_id", "left_semi"
    )


def with_churned(
    customers_df: DataFrame, subscriptions: DataFrame, day: date
) -> DataFrame:
    """Add a `churned` flag to a DataFrame with one row per customer: 1 if no term covers `day`, otherwise 0."""
    retained_df = (
        subscriptions.where(term_covers(lit(day)))
        .select("customer_id")
        .distinct()
        .withColumn("churned", lit(0))
    )
    return customers_df.join(retained_df, "customer_id", "left").fillna({"churned": 1})


def build_date_spine(spark: SparkSession, as_of: date, days: int = 180) -> DataFrame:
    """Return one `report_date` row per day in the trailing window ending on `as_of`."""
    start_date = lit(window_start(as_of, days))
    return spark.range(0, days, 1, 1).select(
        date_add(start_date, col("id").cast("int")).alias("report_date")
    )


def explode_subscription_days(
    subscriptions: DataFrame, as_of: date, days: int = 180
) -> DataFrame:
    """Explode each term into one row per covered day in the trailing window ending on `as_of`."""
    covered_dates = ascending(
        greatest("start_date", lit(window_start(as_of, days))),
        least("end_date", lit(as_of)),
    )
    terms_df = repartition_small_input(subscriptions, "subscription_id")
    return terms_df.select(
        "subscription_id", explode(covered_dates).alias("covered_date"), "customer_id"
    )


def merge_terms_into_spells(subscriptions: DataFrame, end_date: Column) -> DataFrame:
    """Merge each customer's terms into spells of continuous coverage (gaps and islands). `end_date` is inclusive.

    Overlapping, nested and adjacent terms are merged. Terms are pre-aggregated to one row per start date, so each
    window partition is bounded by the number of calendar days, even for corporate customers with many terms.
    """
    daily_starts_df = (
        subscriptions.withColumn("last_day", end_date)
        .where(col("start_date") <= col("last_day"))
        .groupBy("customer_id", "start_date")
        .agg(
            F.max("last_day").alias("last_day"),
            count("*").alias("terms"),
            min_by("plan_id", "subscription_id").alias("plan_id"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    previous_max_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = coalesce(col("gap_days") > 0, lit(True))
    return (
        daily_starts_df.withColumn(
            "gap_days", datediff("start_date", previous_max_end) - 1
        )
        .withColumn(
            "spell_no", count_if(is_spell_start).over(customer_window).cast("int")
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("start_date").alias("spell_start"),
            F.max("last_day").alias("spell_end"),
            (datediff(F.max("last_day"), F.min("start_date")) + 1).alias(
                "covered_days"
            ),
            F.sum("terms").alias("terms"),
            min_by("gap_days", "start_date").alias("gap_days"),
            min_by("plan_id", "start_date").alias("first_plan_id"),
        )
    )


def coverage_spells(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return continuous coverage spells up to `as_of`, so that renewals don't reset tenure or count as gaps."""
    return merge_terms_into_spells(subscriptions, least("end_date", lit(as_of)))


def subscriber_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves for first spells by initial plan. Spells that reach `as_of` are right-censored."""
    is_censored = col("spell_end") == as_of
    durations_df = (
        coverage_spells(subscriptions, as_of)
        .where(col("spell_no") == 1)
        .groupBy(
            col("first_plan_id").alias("plan_id"),
            col("covered_days").alias("duration_days"),
        )
        .agg(
            count_if(~is_censored).alias("ended"),
            count_if(is_censored).alias("censored"),
        )
    )
    plan_window = Window.partitionBy("plan_id")
    at_risk = F.sum(col("ended") + col("censored")).over(
        plan_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        plan_window.orderBy("duration_days")
    )
    at_risk_df = durations_df.select(
        "plan_id", "duration_days", at_risk.alias("at_risk"), "ended", "censored"
    )
    return at_risk_df.withColumn("survival", survival)


def plan_switches(subscriptions: DataFrame) -> DataFrame:
    """Count transitions between each customer's consecutive terms by plan pair. Same-plan transitions are renewals."""
    terms_df = subscriptions.select("customer_id", *TERM_ORDER, "plan_id", "end_date")
    transitions_df = (
        Timelines.of(terms_df, ["customer_id"], TERM_ORDER)
        .with_earlier("previous", MAX, struct(*TERM_ORDER, "plan_id", "end_date"))
        .rows()
        .where(col("previous").isNotNull())
        .groupBy(
            col("previous.plan_id").alias("from_plan_id"),
            col("plan_id").alias("to_plan_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            count_if(datediff("start_date", "previous.end_date") > 1).alias(
                "after_gap"
            ),
        )
    )
    return transitions_df.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_plan_id"))
    )


def renewal_lineage(subscriptions: DataFrame) -> DataFrame:
    """Trace each term back to the root of its renewal chain.

    A term's predecessor is the customer's term that ended the day before it starts, with ties broken by lowest ID.
    Each customer thus has at most one renewable term per day, few enough to collect into a single row and resolve
    chains of any length. Terms that end on or before their start date are excluded.
    """
    terms_df = subscriptions.where(
        col("end_date").isNull() | (col("end_date") > col("start_date"))
    )
    ended_df = terms_df.where(col("end_date").isNotNull())
    renewable_df = first_row_per_key(
        ended_df.select(
            "customer_id", date_add("end_date", 1).alias("renewed_on"), *TERM_ORDER
        ),
        ["customer_id", "renewed_on"],
        ["subscription_id"],
    )
    ancestry_df = (
        renewable_df.groupBy("customer_id")
        .agg(collect_list(struct("renewed_on", *TERM_ORDER)).alias("links"))
        .withColumn("renewal_days", col("links.renewed_on"))
        .select(
            "customer_id", inline(_resolve_ancestry(col("links"), col("renewal_days")))
        )
    )
    lineage_df = lookup_join(
        terms_df,
        ancestry_df,
        ["customer_id", "start_date"],
        "left",
        spread_by=["subscription_id"],
    )
    return lineage_df.select(
        "subscription_id",
        "customer_id",
        "predecessor_id",
        coalesce("root_id", "subscription_id").alias("root_id"),
        coalesce("chain_start", "start_date").alias("chain_start"),
        coalesce_zero("renewal_no").alias("renewal_no"),
    )


def _resolve_ancestry(links: Column, renewal_dates: Column) -> Column:
    """For each renewable term, compute the ancestry of any term that renews it.

    Uses pointer jumping: each link initially points to its predecessor's index, or to itself if it has none. Every
    iteration doubles the distance covered, so each link points to its root after log2(n) iterations.
    """

    def make_pointer(target: Column, steps: Column) -> Column:
        return struct(target.alias("target"), steps.alias("steps")).cast(
            "struct<target: int, steps: int>"
        )

    def init_pointer(link: Column, index: Column) -> Column:
        predecessor_position = array_position(renewal_dates, link["start_date"])
        return when(
            predecessor_position > 0, make_pointer(predecessor_position - 1, lit(1))
        ).otherwise(make_pointer(index, lit(0)))

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers,
            lambda p: make_pointer(
                pointers[p["target"]]["target"],
                p["steps"] + pointers[p["target"]]["steps"],
            ),
        )

    def build_ancestry(link: Column, root: Column) -> Column:
        return struct(
            link["renewed_on"].alias("start_date"),
            link["subscription_id"].alias("predecessor_id"),
            links[root["target"]]["subscription_id"].alias("root_id"),
            links[root["target"]]["start_date"].alias("chain_start"),
            (root["steps"] + 1).alias("renewal_no"),
        )

    iterations = array_repeat(lit(0), ceil(log2(size(links))).cast("int"))
    return zip_with(
        links,
        aggregate(iterations, transform(links, init_pointer), jump_pointers),
        build_ancestry,
    )
