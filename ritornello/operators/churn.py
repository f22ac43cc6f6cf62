"""Month-over-month customer churn and monthly recurring revenue (MRR) churn.

A customer is active in a month if a subscription term of any status covers its first day, so a gap that falls between
two month starts is not churn. The reporting calendar contains the months in which any subscription started: a month
with no starts is treated as missing data, and no churn is measured against it. Businesses small enough to have such
months should set `every_month` to include all months from the first start to the last.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from ritornello.functions.dates import (
    term_covers,
    month_diff,
    month_label,
    month_start,
    month_range,
)
from ritornello.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    coalesce_zero,
    format_percent,
)
from ritornello.operators.joins import union_all
from ritornello.operators.ordering import last_row_per_key
from ritornello.operators.payments import with_mrr
from ritornello.operators.segments import filter_by_segment, filter_by_plan
from ritornello.operators.terms import TERM_ORDER
from ritornello.params import Segment
from ritornello.sources.files import materialize
from ritornello.sources.tables import Tables

LAPSED = "lapsed"
"""State of a customer who has subscribed before but has no active term."""

_MRR_TOTAL_TYPE = "decimal(24,6)"


def observed_months(subscriptions: DataFrame) -> DataFrame:
    """Return the reporting calendar shared by all segments, with the number of terms started in each month."""
    return subscriptions.groupBy(month_start("start_date").alias("month")).agg(
        count("*").alias("started_terms")
    )


def active_at_month_start(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Return the customers active on the first day of each month."""
    active = _build_monthly_presence(
        tables, _select_terms(tables, segment), _build_calendar(tables), segment
    )
    return active.select(month_label("month").alias("month"), "customer_id")


def customer_churn(
    tables: Tables, segment: Segment = Segment(), every_month: bool = False
) -> DataFrame:
    """Count each month's active customers and how many of them churn by the next month.

    With a plan filter, switching plans counts as churn. A month is omitted if the next month isn't in the calendar.
    """
    calendar = _build_calendar(tables, every_month)
    monthly_counts = (
        _build_monthly_presence(
            tables, _select_terms(tables, segment), calendar, segment
        )
        .groupBy("month")
        .agg(
            count("*").alias("opening_customers"),
            count_if("lost").alias("lost_customers"),
        )
    )
    return (
        monthly_counts.where(_has_next_month(calendar, "month"))
        .withColumn("month", month_label("month"))
        .withColumn(
            "churn_pct",
            format_percent(col("lost_customers"), col("opening_customers"), 2),
        )
        .orderBy("month")
    )


def lost_customer_returns(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Return each month's churned customers with the term they left and their reactivation month, if any."""
    calendar = _build_calendar(tables)
    active = _build_monthly_presence(
        tables, _select_terms(tables, segment), calendar, segment
    )
    return active.where(col("lost") & _has_next_month(calendar, "month")).select(
        "customer_id",
        month_label("month").alias("month"),
        "subscription_id",
        "plan_id",
        month_label("next_month").alias("return_month"),
    )


def mrr_snapshot(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    """Return each month's active customers with their subscription term and its MRR."""
    active = _build_monthly_presence(
        tables,
        with_mrr(_select_terms(tables, segment), tables.payments),
        _build_calendar(tables),
        segment,
    )
    return active.select(
        month_label("month").alias("month"),
        "customer_id",
        "subscription_id",
        "plan_id",
        "mrr",
    )


def mrr_churn(
    tables: Tables,
    segment: Segment = Segment(),
    every_month: bool = False,
    annual_plans: Sequence[int] = (),
) -> DataFrame:
    """Compute each month's opening MRR and the MRR lost from customers who churn by the next month.

    This is gross churn; `mrr_movements` adds upgrades and downgrades. A month reports no churn if the next month isn't
    in the calendar. Payments for `annual_plans` are amortized over twelve months.
    """
    calendar = _build_calendar(tables, every_month)
    monthly_totals = (
        _build_monthly_presence(
            tables,
            with_mrr(_select_terms(tables, segment), tables.payments, annual_plans),
            calendar,
            segment,
        )
        .groupBy("month")
        .agg(
            F.sum("mrr").alias("opening"),
            F.sum(when(col("lost"), col("mrr"))).alias("gone"),
        )
        .withColumn(
            "lost", coalesce_zero(when(_has_next_month(calendar, "month"), col("gone")))
        )
    )
    return monthly_totals.select(
        month_label("month").alias("month"),
        col("opening").cast(TOTAL_TYPE).alias("opening_mrr"),
        col("lost").cast(TOTAL_TYPE).alias("lost_mrr"),
        format_percent(col("lost"), col("opening"), 2).alias("mrr_churn_pct"),
    ).orderBy("month")


def churn_by_segment(tables: Tables) -> DataFrame:
    """Compute customer and MRR churn for every market and plan filter in one pass; null means all markets or plans.

    Churn is additive across markets but not plans: a customer who switches plans churns from the plan, not from the
    business. Each term is therefore tracked twice, once within its plan and once across all plans.
    """
    calendar = _build_calendar(tables)
    terms = with_mrr(_select_terms(tables), tables.payments).withColumn(
        "scope", explode(array("plan_id", lit(None)))
    )
    active = _build_monthly_presence(tables, terms, calendar, within=["scope"])
    market_totals = active.groupBy(
        "market_id", col("scope").alias("plan_id"), "month"
    ).agg(
        count("*").alias("opening_customers"),
        count_if("lost").alias("lost_customers"),
        F.sum("mrr").alias("opening_mrr"),
        F.sum(when(col("lost"), col("mrr"))).alias("lost_mrr"),
    )
    return (
        market_totals.where(_has_next_month(calendar, "month"))
        .groupingSets(
            [["market_id", "plan_id", "month"], ["plan_id", "month"]],
            "market_id",
            "plan_id",
            "month",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opening_customers", "lost_customers")
            ),
            *(sum_amounts(name).alias(name) for name in ("opening_mrr", "lost_mrr")),
        )
        .withColumn("month", month_label("month"))
    )


def mrr_movements(tables: Tables) -> DataFrame:
    """Break down each market's month-over-month MRR change into gains, expansion, contraction and churn."""
    calendar = _build_calendar(tables)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    mrr, change = col("mrr"), col("change")
    monthly_totals = (
        _build_monthly_presence(
            tables, with_mrr(_select_terms(tables), tables.payments), calendar
        )
        .withColumn(
            "arrived",
            ~lag("month").over(customer_window).eqNullSafe(add_months("month", -1)),
        )
        .withColumn(
            "change", when(~col("lost"), lead("mrr").over(customer_window) - mrr)
        )
        .groupBy("market_id", "month")
        .agg(
            F.sum("mrr").alias("present"),
            F.sum(when(col("arrived"), mrr)).alias("arrived"),
            F.sum(when(change > 0, change)).alias("expansion"),
            F.sum(when(change < 0, -change)).alias("contraction"),
            F.sum(when(col("lost"), mrr)).alias("lost"),
        )
    )
    # Each month's totals supply its own opening balance and the previous month's closing balance.
    periods = monthly_totals.withColumn(
        "step", explode(array("month", add_months("month", -1)))
    )
    is_opening = col("step") == col("month")

    def sum_if(condition: Column, amount_col: str) -> Column:
        return sum_amounts(when(condition, col(amount_col)), _MRR_TOTAL_TYPE)

    return (
        periods.where(
            array_contains(calendar, col("step")) & _has_next_month(calendar, "step")
        )
        .groupBy("market_id", month_label("step").alias("step"))
        .agg(
            sum_if(is_opening, "present").alias("opening_mrr"),
            sum_if(~is_opening, "arrived").alias("gained"),
            *(
                sum_if(is_opening, name).alias(name)
                for name in ("expansion", "contraction", "lost")
            ),
            sum_if(~is_opening, "present").alias("closing_mrr"),
        )
        .withColumnRenamed("step", "month")
    )


def forecast_plan_mix(
    subscriptions: DataFrame, as_of: date, past_months: int = 12, horizon: int = 12
) -> DataFrame:
    """Forecast the plan mix from the `as_of` month using historical retention, switching, churn and reactivation rates.

    The rates form a Markov chain over the plans and `LAPSED`; new customers are not modelled. The chain is stored as
    one row per observed transition and each month is a join and a sum, so any number of plans is supported.
    """
    transitions = materialize(
        _count_state_transitions(subscriptions, as_of.replace(day=1), past_months)
    )
    is_transition = col("next_state").isNotNull()
    outgoing_count = F.sum(when(is_transition, col("count"))).over(
        Window.partitionBy("state")
    )
    # A state seen only in the last month has no outgoing transitions, so treat it as absorbing.
    rate = when(is_transition, col("count") / outgoing_count).when(
        outgoing_count.isNull(), 1.0
    )
    rates = materialize(
        transitions.select(
            "state", coalesce("next_state", "state").alias("target"), rate.alias("rate")
        )
    )

    def sum_by_state(flows: DataFrame) -> DataFrame:
        return materialize(
            flows.groupBy("state").agg(
                coalesce_zero(F.sum("flow")).alias("expected_customers")
            )
        )

    plan_mixes = [
        sum_by_state(
            transitions.select(
                "state", when(~is_transition, col("count").cast("double")).alias("flow")
            )
        )
    ]
    flow = (col("expected_customers") * col("rate")).alias("flow")
    for _ in range(horizon):
        flows = rates.join(plan_mixes[-1], "state").select(
            col("target").alias("state"), flow
        )
        plan_mixes.append(
            sum_by_state(union_all([flows, plan_mixes[0].select("state")]))
        )
    return union_all(
        mix.select(lit(offset).alias("months_ahead"), "*")
        for offset, mix in enumerate(plan_mixes)
    )


def _count_state_transitions(
    subscriptions: DataFrame, last_month: date, past_months: int
) -> DataFrame:
    """Count (`state`, `next_state`) pairs across customer-months; `next_state` is null for the last month."""
    cutoff = lit(last_month)
    terms = subscriptions.where(col("start_date") <= cutoff).select(
        "customer_id", *TERM_ORDER, "end_date", "plan_id"
    )
    # A customer has a state in every month from a term's start onwards, even after the term has ended.
    months = array([add_months(cutoff, -offset) for offset in range(past_months + 1)])
    return (
        _build_month_spans(terms, ["customer_id"])
        .withColumn("month", explode(months))
        .where(col("month") >= col("start_date"))
        .withColumn("covering", term_covers(col("month")))
        .transform(_get_latest_per_month, ["customer_id"], ["covering", *TERM_ORDER])
        .withColumn(
            "state",
            when(col("covering"), col("plan_id").cast("string")).otherwise(LAPSED),
        )
        .withColumn(
            "next_state",
            lead("state").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .groupBy("state", "next_state")
        .count()
    )


def _select_terms(tables: Tables, segment: Segment = Segment()) -> DataFrame:
    return filter_by_plan(tables.subscriptions, segment).select(
        "customer_id", *TERM_ORDER, "end_date", "plan_id"
    )


def _build_calendar(tables: Tables, every_month: bool = False) -> Column:
    """Return the reporting months as a single sorted array."""
    month = month_start("start_date")
    months = (
        month_range(F.min(month), F.max(month))
        if every_month
        else sort_array(collect_set(month))
    )
    return tables.subscriptions.agg(months).scalar()


def _has_next_month(calendar: Column, month_col: str) -> Column:
    return array_contains(calendar, add_months(month_col, 1))


def _build_month_spans(terms: DataFrame, holder: Sequence[str]) -> DataFrame:
    """Deduplicate terms that cover the same month starts, then repartition by customer.

    Only the latest such term per `holder` key affects the result. That leaves at most one term per key and month range,
    so all later steps can reuse the partitioning by customer and the monthly rows are never shuffled.
    """
    span = {
        "_before": month_start(date_sub("start_date", 1)),
        "_last": month_start("end_date"),
    }
    return (
        last_row_per_key(terms.withColumns(span), [*holder, *span], TERM_ORDER)
        .drop(*span)
        .repartition("customer_id")
    )


def _build_monthly_presence(
    tables: Tables,
    terms: DataFrame,
    calendar: Column,
    segment: Segment = Segment(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per known customer and active month, with the latest term covering the month start.

    `next_month` is the customer's next active month, and `lost` is true unless that is the following calendar month.
    `within` lists additional grouping columns; a customer is tracked separately in each group.
    """
    key_cols = ["customer_id", *within]
    # A term's start month is always in the calendar, so the months it overlaps are a slice starting there.
    month_count = greatest(
        coalesce(month_diff("start_date", "end_date") + 1, size("calendar")), lit(0)
    )
    term_months = F.slice(
        "calendar", array_position("calendar", month_start("start_date")), month_count
    )
    return (
        filter_by_segment(
            _build_month_spans(terms, key_cols), tables.customers, segment
        )
        .withColumn("calendar", calendar)
        .withColumn("month", explode(term_months))
        .where(term_covers(col("month")))
        .transform(_get_latest_per_month, key_cols, TERM_ORDER)
        .withColumn("lost", ~col("next_month").eqNullSafe(add_months("month", 1)))
    )


def _get_latest_per_month(
    rows: DataFrame, holder: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per `holder` key and `month`, and add the key's `next_month` with data, using a single sort."""
    next_month = lead("month").over(
        Window.partitionBy(*holder).orderBy("month", *order)
    )
    return rows.withColumn("next_month", next_month).where(
        ~col("next_month").eqNullSafe(col("month"))
    )
