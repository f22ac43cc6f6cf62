"""Subscription term, renewal and coverage queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.functions.dates import month_label
from ritornello.operators import segments, terms
from ritornello.params import Segment
from ritornello.plans.billing import build_terms, get_terms_table
from ritornello.queries.defaults import CUTOFF, resolve_output_dir
from ritornello.sources.tables import load_tables


def renewal_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each agreement into its full schedule of consecutive terms, including future terms."""
    schedule_df = terms.expand_renewals(load_tables(spark, data_dir).agreements)
    return schedule_df.select(
        "agreement_id", "term_no", "months", "start_date", "end_date"
    )


def subscription_terms_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = CUTOFF
) -> DataFrame:
    """Store the agreements' terms as a subscriptions table, each with its status at the cutoff."""
    terms_table = get_terms_table(spark, resolve_output_dir(spark, out_dir))
    build_terms(load_tables(spark, data_dir), as_of, terms_table)
    return terms_table.read().select(
        "agreement_id",
        "term_no",
        "customer_id",
        "plan_id",
        "start_date",
        "end_date",
        "status",
    )


def segment_subscriptions(
    spark: SparkSession, data_dir: str, *, segment: Segment = Segment()
) -> DataFrame:
    """Return the segment's subscriptions that have a matching customer, with that customer's market."""
    return segments.segment_subscriptions(load_tables(spark, data_dir), segment)


def first_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest subscription and the cohort derived from it."""
    first_subscription_df = terms.get_first_subscription(
        load_tables(spark, data_dir).subscriptions
    )
    return first_subscription_df.withColumn("cohort", month_label("cohort"))


def current_subscription(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Return each customer's active subscription at the cutoff, as used for risk scoring."""
    return terms.current_subscription(load_tables(spark, data_dir).subscriptions, as_of)


def latest_subscription(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Return each customer's most recently recorded subscription, with its effective end date."""
    return terms.get_latest_subscription(load_tables(spark, data_dir), as_of)


def subscription_days(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF, days: int = 180
) -> DataFrame:
    """Explode each subscription into one row per covered date in the `days` lookback window."""
    return terms.explode_subscription_days(
        load_tables(spark, data_dir).subscriptions, as_of, days
    )


def coverage_spells(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Return each customer's continuous subscription periods and the gaps between them."""
    return terms.coverage_spells(
        load_tables(spark, data_dir).subscriptions, as_of
    ).drop("first_plan_id")


def subscriber_survival(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Compute new subscriber survival (time to first lapse) by initial plan."""
    return terms.subscriber_survival(load_tables(spark, data_dir).subscriptions, as_of)


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize renewals and plan changes by previous and next plan."""
    return terms.plan_switches(load_tables(spark, data_dir).subscriptions)


def renewal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's predecessor and the root term of its renewal chain."""
    return terms.renewal_lineage(load_tables(spark, data_dir).subscriptions)
