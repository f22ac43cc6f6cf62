"""Rule-based churn risk scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.operators import risk, risk_history
from ritornello.params import RiskRules, Segment
from ritornello.plans.risk_history import (
    get_history_table,
    read_risk_history,
    run_risk_report,
)
from ritornello.queries.defaults import CUTOFF, MONTH_BEFORE_CUTOFF, resolve_output_dir
from ritornello.sources.tables import Tables, load_tables

EARLY_WARNING = RiskRules(
    low_minutes=45, activity_days=14, failed_days=60, expiry_days=30, tenure_months=3
)
"""Thresholds that raise each warning sooner than the standard ones."""


def recent_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Aggregate each customer's listening activity over the risk lookback window."""
    return risk.recent_activity(load_tables(spark, data_dir), as_of, rules)


def recent_failed_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Aggregate each customer's failed payments over the risk lookback window."""
    return risk.recent_failed_payments(load_tables(spark, data_dir), as_of, rules)


def risk_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
) -> DataFrame:
    """Return the raw risk metrics and four risk flags for each current subscriber."""
    return risk.risk_flags(load_tables(spark, data_dir), as_of, rules, segment)


def at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
) -> DataFrame:
    """Return current subscribers with at least one risk flag, including their score, tier and diagnosis."""
    return risk.at_risk_customers(load_tables(spark, data_dir), as_of, rules, segment)


def risk_report_saved(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
    segment: Segment = Segment(),
    only_at_risk: bool = True,
    save: bool = True,
) -> DataFrame:
    """Run the standard risk report and, if `save` is true, append it to the risk history."""
    history_table = (
        get_history_table(spark, resolve_output_dir(spark, out_dir)) if save else None
    )
    tables = load_tables(spark, data_dir)
    return run_risk_report(
        tables, as_of, rules, segment, only_at_risk=only_at_risk, history=history_table
    )


def risk_report_market(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, market_id: int = 5
) -> DataFrame:
    """Return the risk report for one market, including healthy customers, without saving it."""
    return run_risk_report(
        load_tables(spark, data_dir),
        as_of,
        segment=Segment(market_id),
        only_at_risk=False,
    )


def risk_report_tuned(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = EARLY_WARNING,
    segment: Segment = Segment(plan_id=2),
) -> DataFrame:
    """Return metrics and scores for one plan's at-risk customers using custom thresholds, without saving them."""
    report_df = run_risk_report(load_tables(spark, data_dir), as_of, rules, segment)
    return report_df.select(
        "customer_id", "tenure_days", "avg_minutes", "failed_payments", "risk_score"
    )


def risk_history_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = (MONTH_BEFORE_CUTOFF, CUTOFF, CUTOFF),
) -> DataFrame:
    """Run and save the risk report for each cutoff, then return the score history, newest first."""
    tables = load_tables(spark, data_dir)
    history_table = get_history_table(spark, resolve_output_dir(spark, out_dir))
    for as_of in cutoffs:
        run_risk_report(tables, as_of, history=history_table)
    return read_risk_history(history_table).select(
        "report_id", "run_no", "run_ts", "as_of", "customer_id", "risk_score"
    )


def risk_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported or saved risk history in `data_dir` with run numbers, newest first, without rescoring."""
    return risk_history.with_run_numbers(load_tables(spark, data_dir).risk_history)


def risk_history_changes(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Classify customers' risk changes between the last two saved cutoffs as new, worse, better, recovered or left."""
    return risk_history.risk_history_changes(
        _load_tables_with_history(spark, data_dir, history_dir)
    )


def risk_episodes(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Return each customer's at-risk episodes with duration, peak score and subsequent subscription outcome."""
    return risk_history.risk_episodes(
        _load_tables_with_history(spark, data_dir, history_dir)
    )


def risk_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, min_score: int = 2
) -> DataFrame:
    """Aggregate high-risk customers, their listening activity and failed payments by country and risk tier."""
    return risk.risk_summary(
        risk.build_risk_report(load_tables(spark, data_dir), as_of), min_score
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Aggregate monthly recurring revenue (MRR) by market and risk score."""
    return risk.revenue_at_risk(load_tables(spark, data_dir), as_of, rules)


def risk_score_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = MONTH_BEFORE_CUTOFF,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Count customers by risk score transition between two cutoffs."""
    return risk.risk_score_transitions(
        load_tables(spark, data_dir), before, as_of, rules
    )


def risk_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = MONTH_BEFORE_CUTOFF,
    rules: RiskRules = RiskRules(),
    horizon_days: int = 30,
) -> DataFrame:
    """Backtest risk scores at a past cutoff against observed churn."""
    return risk.backtest_risk_rules(
        load_tables(spark, data_dir), as_of, rules, horizon_days
    )


def _load_tables_with_history(
    spark: SparkSession, data_dir: str, history_dir: str | None
) -> Tables:
    return load_tables(spark, data_dir).replace(
        risk_history=load_tables(spark, history_dir or data_dir).risk_history
    )
