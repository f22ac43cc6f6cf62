"""Retention and lifetime value (LTV) by cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.operators import lifetime_value, payments, retention
from ritornello.params import Segment
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.tables import load_tables


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    segment: Segment = Segment(),
    horizon: int = 6
) -> DataFrame:
    """Compute the share of each monthly cohort with a payment or listening activity in each subsequent month."""
    return retention.retention_matrix(
        load_tables(spark, data_dir), as_of, segment, horizon
    )


def retention_matrix_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    segment: Segment = Segment(market_id=4, plan_id=2)
) -> DataFrame:
    """Compute a segment's retention matrix (default: home market customers who started on the individual plan)."""
    return retention_matrix(spark, data_dir, as_of=as_of, segment=segment)


def retention_by_segment(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, horizon: int = 6
) -> DataFrame:
    """Compute cohort retention for every combination of market and first-plan filters."""
    return retention.retention_by_segment(load_tables(spark, data_dir), as_of, horizon)


def cohort_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    segment: Segment = Segment()
) -> DataFrame:
    """Count the customers who first subscribed in each complete month."""
    return retention.cohort_sizes(load_tables(spark, data_dir), as_of, segment)


def active_months(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Return the complete months in which each customer had a payment or listening activity."""
    return retention.active_months(load_tables(spark, data_dir), as_of)


def cohort_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CUTOFF,
    segment: Segment = Segment()
) -> DataFrame:
    """Return cohort retention in long format over each cohort's full history."""
    return retention.cohort_activity(load_tables(spark, data_dir), as_of, segment)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per paying customer, including deleted customers."""
    return payments.customer_revenue(load_tables(spark, data_dir))


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Return each customer's cohort, first plan and realized revenue."""
    return lifetime_value.customer_lifetime_value(load_tables(spark, data_dir), segment)


def cohort_ltv(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Compute each cohort's size, total revenue and average revenue per customer."""
    return lifetime_value.cohort_ltv(load_tables(spark, data_dir), segment)


def cohort_ltv_by_currency(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Compute cohort LTV per market currency to avoid summing across currencies."""
    return lifetime_value.cohort_ltv_by_currency(load_tables(spark, data_dir), segment)


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort LTV for every combination of market and first-plan filters."""
    return lifetime_value.ltv_by_segment(load_tables(spark, data_dir))


def ltv_curve(spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF) -> DataFrame:
    """Compute cumulative revenue per customer by month for each market and cohort."""
    return lifetime_value.ltv_curve(load_tables(spark, data_dir), as_of)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of customer LTV per market and first plan."""
    return lifetime_value.approx_ltv_quantiles(load_tables(spark, data_dir))
