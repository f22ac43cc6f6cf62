"""Data quality audits of the base tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ritornello.operators import audits, constraints
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.tables import load_tables


def integrity_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Run the post-load audit: row counts, subscription overlaps, uncovered activity, orphans and missing prices."""
    return audits.integrity_audit(load_tables(spark, data_dir), as_of)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return audits.table_counts(load_tables(spark, data_dir)).orderBy("table_name")


def overlapping_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of subscriptions with the same customer and overlapping date ranges."""
    return audits.find_overlapping_subscriptions(
        load_tables(spark, data_dir).subscriptions
    )


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping subscription pairs per customer, even when there are too many pairs to materialize."""
    return audits.count_overlaps(load_tables(spark, data_dir).subscriptions)


def uncovered_activity(
    spark: SparkSession, data_dir: str, *, as_of: date = CUTOFF
) -> DataFrame:
    """Find daily activity records not covered by any of the customer's subscriptions."""
    return audits.uncovered_activity(load_tables(spark, data_dir), as_of)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that reference an unknown payment method."""
    return audits.find_orphan_payments(load_tables(spark, data_dir))


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that reference an unknown subscription."""
    return audits.find_orphan_sessions(load_tables(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, length and check constraint."""
    return constraints.count_constraint_violations(load_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key and unique key values."""
    return constraints.find_duplicate_keys(load_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key."""
    return constraints.count_foreign_key_violations(load_tables(spark, data_dir))
