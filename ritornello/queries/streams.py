"""Streaming jobs. By default, each job processes all available files, stops, and returns its output table.

When restarted with the same `out_dir`, a job processes only new files. Pass `Pace(interval=...)` to keep it
running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.params import RiskRules
from ritornello.queries.defaults import CUTOFF, resolve_output_dir
from ritornello.streaming import engagement, payments, sessions
from ritornello.streaming.jobs import Pace


def stream_activity_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally load staged activity, one row per new (customer, date) key."""
    return engagement.start_staged_activity_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), pace
    ).finish()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally aggregate daily revenue, royalties and failed payments by currency."""
    return payments.start_daily_revenue_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), pace=pace
    ).finish()


def stream_failed_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally aggregate recent failed payments by customer."""
    return payments.start_failed_payments_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), as_of, rules, pace
    ).finish()


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    rules: RiskRules = RiskRules(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each current subscriber's risk score from activity and payments."""
    job = engagement.start_risk_scores_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), as_of, rules, pace
    )
    return job.finish().drop("events")


def stream_active_months(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each customer's active months from payments and activity, for cohort retention."""
    return engagement.start_active_months_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), as_of, pace
    ).finish()


def stream_device_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally count sessions and distinct customers by hour and device."""
    return sessions.start_device_usage_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), pace
    ).finish()


def stream_session_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for each session that puts its subscription over the plan's concurrent session limit."""
    return sessions.start_session_limit_alerts_stream(
        spark, data_dir, resolve_output_dir(spark, out_dir), pace
    ).finish()
