"""Session and listening activity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.operators import listening, sessions
from ritornello.params import RiskRules
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.tables import load_tables


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and share of all sessions for each device."""
    return sessions.device_share(load_tables(spark, data_dir).sessions)


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per customer and subscription and compare them with the plan limit."""
    return sessions.active_sessions(load_tables(spark, data_dir))


def concurrent_session_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak session concurrency per subscription and compare it with the plan limit."""
    return sessions.concurrent_session_peaks(load_tables(spark, data_dir))


def session_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session minutes per customer and day, alongside the minutes reported in the activity table."""
    return sessions.session_daily_minutes(load_tables(spark, data_dir))


def session_entitlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that used another customer's subscription or started outside the subscription term."""
    return sessions.audit_session_entitlements(load_tables(spark, data_dir))


def shared_address_groups(
    spark: SparkSession, data_dir: str, *, largest_home: int = 10
) -> DataFrame:
    """Group customers connected by home IP addresses to identify households and shared accounts."""
    return sessions.find_shared_address_groups(
        load_tables(spark, data_dir).sessions, largest_home
    )


def heavy_session_sources(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: customers and IP addresses that account for at least 1/`one_in` of all sessions."""
    return sessions.find_session_heavy_hitters(
        load_tables(spark, data_dir).sessions, one_in
    )


def daily_engagement(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, days: int = 180
) -> DataFrame:
    """Return subscriber counts, listener counts and listening minutes per market and day."""
    return listening.daily_engagement(load_tables(spark, data_dir), as_of, days)


def listening_trend(
    spark: SparkSession, data_dir: str, *, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Compute rolling listening averages per customer and day, and flag drops below the low-activity threshold."""
    return listening.listening_trend(load_tables(spark, data_dir).activity, rules)


def approx_rolling_listeners(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, days: int = 180
) -> DataFrame:
    """Estimate daily, weekly and monthly distinct listeners for each day."""
    return listening.approx_rolling_listeners(
        load_tables(spark, data_dir).activity, as_of, days
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Estimate distinct active customers by month, quarter and year, per market and overall."""
    return listening.approx_active_customers(load_tables(spark, data_dir), as_of)


def approx_listening_quantiles(
    spark: SparkSession, data_dir: str, *, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Estimate quantiles of daily listening per market and month, to help set the low-activity threshold."""
    return listening.approx_listening_quantiles(load_tables(spark, data_dir), rules)
