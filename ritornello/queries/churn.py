"""Customer churn and monthly recurring revenue (MRR) churn reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.functions.dates import month_label
from ritornello.operators import churn, payments
from ritornello.operators.segments import segment_subscriptions
from ritornello.params import BillingRules, Segment
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.tables import load_tables


def observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months covered by the churn reports, with the number of subscription terms started in each."""
    months_df = churn.observed_months(load_tables(spark, data_dir).subscriptions)
    return months_df.withColumn("month", month_label("month")).orderBy("month")


def active_at_month_start(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Return the customers subscribed on the first day of each month."""
    return churn.active_at_month_start(load_tables(spark, data_dir), segment)


def customer_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: Segment = Segment(),
    every_month: bool = False
) -> DataFrame:
    """Count the customers subscribed at the start of each month and those who churn by the start of the next."""
    return churn.customer_churn(load_tables(spark, data_dir), segment, every_month)


def lost_customer_returns(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Return each month's churned customers and their reactivation month, if any."""
    return churn.lost_customer_returns(load_tables(spark, data_dir), segment)


def subscription_mrr(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Compute MRR for each subscription that belongs to a known customer."""
    tables = load_tables(spark, data_dir)
    return payments.with_mrr(segment_subscriptions(tables, segment), tables.payments)


def mrr_snapshot(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Return each subscribed customer's subscription term and MRR as of the first day of each month."""
    return churn.mrr_snapshot(load_tables(spark, data_dir), segment)


def mrr_churn(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Compute each month's opening MRR and the MRR lost to customer churn."""
    return churn.mrr_churn(load_tables(spark, data_dir), segment)


def normalized_mrr_churn(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Compute MRR churn for every calendar month, with annual prices amortized over twelve months."""
    tables = load_tables(spark, data_dir)
    return churn.mrr_churn(
        tables, segment, every_month=True, annual_plans=BillingRules().annual_plans
    )


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's monthly MRR change into gains, expansion, contraction and churn."""
    return churn.mrr_movements(load_tables(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer churn and MRR churn for every combination of market and plan filters."""
    return churn.churn_by_segment(load_tables(spark, data_dir))


def plan_mix_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, horizon: int = 12
) -> DataFrame:
    """Forecast customer counts per plan for the next `horizon` months using the past year's transition rates."""
    return churn.forecast_plan_mix(
        load_tables(spark, data_dir).subscriptions, as_of, horizon=horizon
    )
