"""Rule-based churn risk scoring: one point for each of four risk flags.

The standard reports score the current state of the tables: subscriptions are selected by current status, and lookback
windows have no upper bound. With `point_in_time`, scoring uses the subscriptions that covered a past cutoff date and
only the listening and payments up to that date, as required for comparing cutoffs and backtesting the rules.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    inline,
    least,
    lit,
    lower,
    struct,
    when,
)

from ritornello.functions.dates import filter_date_range
from ritornello.functions.metrics import accuracy, precision_recall_f1, confusion_counts
from ritornello.functions.numbers import (
    sum_amounts,
    coalesce_zero,
    ratio_or_zero,
    rounded_mean,
)
from ritornello.operators.listening import listening_totals
from ritornello.operators.payments import customer_payment_failures, with_mrr
from ritornello.operators.segments import filter_by_segment
from ritornello.operators.sizing import broadcast_catalog
from ritornello.operators.terms import (
    covering_subscription,
    current_subscription,
    with_churned,
)
from ritornello.params import RiskLabels, RiskRules, Segment
from ritornello.sources.tables import Tables

RISK_FLAGS = ("low_activity", "failed_payment", "expiring", "dormant")

_DAYS_PER_MONTH = 30


def filter_lookback(
    df: DataFrame, date_col: str, as_of: date, days: int, point_in_time: bool = False
) -> DataFrame:
    """Keep rows dated at most `days` before `as_of`. With `point_in_time`, also exclude rows after `as_of`."""
    return filter_date_range(
        df, date_col, as_of - timedelta(days=days), as_of if point_in_time else None
    )


def recent_activity(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    point_in_time: bool = False,
) -> DataFrame:
    """Return each customer's listening totals within the lookback window."""
    recent_df = filter_lookback(
        tables.by_period("activity"),
        "activity_date",
        as_of,
        rules.activity_days,
        point_in_time,
    )
    return listening_totals(recent_df)


def recent_failed_payments(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    point_in_time: bool = False,
) -> DataFrame:
    """Summarize each customer's failed payments within the lookback window, even if a later payment succeeded."""
    recent_df = filter_lookback(
        tables.by_period("payments"),
        "payment_date",
        as_of,
        rules.failed_days,
        point_in_time,
    )
    return customer_payment_failures(recent_df, tables.subscriptions)


def get_subscribers_to_score(
    tables: Tables,
    as_of: date,
    segment: Segment = Segment(),
    point_in_time: bool = False,
) -> DataFrame:
    """Return the customers eligible for scoring, with their profile, subscription and plan.

    Each customer's subscription is selected before the segment filter is applied.
    """
    select_subscription = (
        covering_subscription if point_in_time else current_subscription
    )
    subscribers = filter_by_segment(
        select_subscription(tables.subscriptions, as_of),
        tables.customers,
        segment,
        profile=["email", "age"],
    )
    return subscribers.join(
        broadcast_catalog(tables.service_plans.select("plan_id", "plan_name")),
        "plan_id",
    )


def apply_risk_rules(
    metrics_df: DataFrame, as_of: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Add the `RISK_FLAGS` and `risk_score` to subscribers with `minutes`, `activity_rows` and `failed_payments`.

    A subscriber with no activity rows can be flagged as `dormant`, but not as `low_activity`.
    """
    features_df = metrics_df.withColumns(
        {
            "tenure_days": datediff(lit(as_of), "start_date"),
            "avg_minutes": ratio_or_zero(col("minutes"), col("activity_rows")),
            "failed_payments": coalesce_zero("failed_payments"),
        }
    )
    avg_minutes = col("avg_minutes")
    is_annual = lower("plan_name").contains(rules.annual_marker.lower())
    conditions = {
        "low_activity": (col("activity_rows") > 0) & (avg_minutes < rules.low_minutes),
        "failed_payment": col("failed_payments") > 0,
        "expiring": datediff("end_date", lit(as_of)).between(0, rules.expiry_days)
        & ~is_annual,
        "dormant": (col("tenure_days") > rules.tenure_months * _DAYS_PER_MONTH)
        & (avg_minutes < rules.low_minutes / 2),
    }
    flagged_df = features_df.withColumns(
        {
            flag: when(condition, 1).otherwise(0)
            for flag, condition in conditions.items()
        }
    )
    return flagged_df.withColumn("risk_score", sum(col(flag) for flag in RISK_FLAGS))


def risk_scores(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    point_in_time: bool = False,
) -> DataFrame:
    """Return each eligible subscriber's metrics, flags and risk score. Each join input has one row per customer."""
    metrics_df = (
        get_subscribers_to_score(tables, as_of, segment, point_in_time)
        .join(
            recent_activity(tables, as_of, rules, point_in_time), "customer_id", "left"
        )
        .join(
            recent_failed_payments(tables, as_of, rules, point_in_time),
            "customer_id",
            "left",
        )
    )
    return apply_risk_rules(metrics_df, as_of, rules)


def risk_flags(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
) -> DataFrame:
    """Return the raw metrics and four risk flags for each current subscriber."""
    return risk_scores(tables, as_of, rules, segment).select(
        "customer_id",
        "subscription_id",
        "tenure_days",
        "avg_minutes",
        coalesce_zero("active_days").alias("active_days"),
        "failed_payments",
        *RISK_FLAGS,
    )


def at_risk_customers(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    labels: RiskLabels = RiskLabels(),
) -> DataFrame:
    """Return subscribers with at least one risk flag, sorted by urgency, with `avg_minutes` unrounded."""
    at_risk_df = risk_scores(tables, as_of, rules, segment).where(col("risk_score") > 0)
    return sort_by_urgency(_format_report(at_risk_df, tables.markets, labels))


def build_risk_report(
    tables: Tables,
    as_of: date,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    labels: RiskLabels = RiskLabels(),
    only_at_risk: bool = True,
) -> DataFrame:
    """Build the standard risk report, unsorted. `avg_minutes` is rounded to two decimal places after scoring."""
    scores = risk_scores(tables, as_of, rules, segment)
    report_df = scores.where(col("risk_score") > 0) if only_at_risk else scores
    avg_minutes = rounded_mean(
        coalesce_zero("minutes"), coalesce("activity_rows", lit(1)), "decimal(10,2)"
    )
    return _format_report(
        report_df.withColumn("avg_minutes", avg_minutes), tables.markets, labels
    )


def sort_by_urgency(report: DataFrame) -> DataFrame:
    """Sort by risk score descending, then by average listening minutes ascending."""
    return report.orderBy(desc("risk_score"), "avg_minutes", "customer_id")


def risk_summary(report: DataFrame, min_score: int = 2) -> DataFrame:
    """Summarize customers scoring at least `min_score` by country and risk tier, excluding null countries."""
    return (
        report.where((col("risk_score") >= min_score) & col("country").isNotNull())
        .groupBy("country", "risk_tier")
        .agg(
            count("*").alias("customers"),
            (F.sum("avg_minutes").cast("double") / count("*")).alias("avg_minutes"),
            F.sum("failed_payments").alias("failed_payments"),
        )
        .orderBy("country", "risk_tier")
    )


def revenue_at_risk(
    tables: Tables, as_of: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return the customer count and monthly recurring revenue by market and risk score."""
    grouped = with_mrr(risk_scores(tables, as_of, rules), tables.payments).groupBy(
        "market_id", "risk_score"
    )
    return grouped.agg(count("*").alias("customers"), sum_amounts("mrr").alias("mrr"))


def risk_score_transitions(
    tables: Tables, from_date: date, to_date: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Count customers per score transition between two cutoff dates. A null score means not subscribed."""

    def get_scores(as_of: date, output_col: str) -> DataFrame:
        return risk_scores(tables, as_of, rules, point_in_time=True).select(
            "customer_id", col("risk_score").alias(output_col)
        )

    transitions = get_scores(from_date, "score_before").join(
        get_scores(to_date, "score_after"), "customer_id", "full"
    )
    return transitions.groupBy("score_before", "score_after").agg(
        count("*").alias("customers")
    )


def backtest_risk_rules(
    tables: Tables, as_of: date, rules: RiskRules = RiskRules(), horizon_days: int = 30
) -> DataFrame:
    """Evaluate how well each score threshold at a past cutoff date predicted churn `horizon_days` later."""
    scores = risk_scores(tables, as_of, rules, point_in_time=True)
    outcomes = with_churned(
        scores, tables.subscriptions, as_of + timedelta(days=horizon_days)
    )

    def build_confusion_matrix(min_score: int) -> Column:
        counts = confusion_counts(col("risk_score") >= min_score, col("churned") == 1)
        return struct(lit(min_score).alias("min_score"), *counts)

    thresholds = outcomes.agg(
        array(
            [build_confusion_matrix(score) for score in range(1, len(RISK_FLAGS) + 1)]
        ).alias("thresholds")
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return thresholds.select(inline("thresholds")).withColumns(
        {**precision_recall_f1(tp, fp, fn), "accuracy": accuracy(tp, fp, fn, tn)}
    )


def _format_report(
    scores: DataFrame, markets: DataFrame, labels: RiskLabels
) -> DataFrame:
    """Add the country, risk tier and diagnosis, and select the report's output columns."""
    score = col("risk_score")
    diagnosis = concat_ws(
        "", *(when(col(flag) == 1, getattr(labels, flag)) for flag in RISK_FLAGS)
    )
    return scores.join(
        broadcast_catalog(markets.select("market_id", "country")), "market_id", "left"
    ).select(
        "customer_id",
        "email",
        "country",
        "age",
        "plan_name",
        "start_date",
        "end_date",
        "tenure_days",
        "avg_minutes",
        "failed_payments",
        "risk_score",
        lit(list(labels.tiers))[least(score, lit(len(labels.tiers) - 1))].alias(
            "risk_tier"
        ),
        when(score == 0, labels.healthy).otherwise(diagnosis).alias("diagnosis"),
    )
