"""Nightly load of staged listening minutes into the activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ritornello.operators.constraints import mark_accepted, is_accepted
from ritornello.operators.joins import union_all
from ritornello.operators.ordering import assign_ids
from ritornello.operators.staging import validate_staged_rows, get_new_customer_days
from ritornello.schema import ACTIVITY
from ritornello.sources.files import materialize
from ritornello.sources.store import ValidatedTable
from ritornello.sources.tables import Tables, get_warehouse_table


def get_activity_table(spark: SparkSession, root: str) -> ValidatedTable:
    """Return the warehouse activity table. Records loaded from staging include a `staged_at` timestamp."""
    return get_warehouse_table(spark, root, ACTIVITY, extra="staged_at timestamp_ntz")


def load_daily_activity(tables: Tables, target_table: ValidatedTable) -> None:
    """Append new customer-days from `tables.activity_stage`, including late-arriving data of any age.

    New rows get the next available IDs in staging order. New and newly rejected rows are committed atomically, so a
    failed run leaves no partial writes. The load is idempotent: restaging the same rows adds no records.
    """
    validated_df = materialize(validate_staged_rows(tables.activity_stage, tables))
    with_ids_df = assign_ids(
        get_new_customer_days(validated_df, target_table.by_period()),
        ACTIVITY.id_column,
        ["staged_at", "customer_id", "activity_date"],
        target_table.stored.next_id(ACTIVITY.id_column),
    )
    rejected_df = validated_df.where(~is_accepted()).subtract(
        target_table.quarantine().select(*validated_df.columns)
    )
    target_table.append(union_all([mark_accepted(with_ids_df), rejected_df]))


def read_appended_activity(table: ValidatedTable) -> DataFrame:
    """Return the accepted activity rows that were loaded from staging."""
    return (
        table.records()
        .where(is_accepted() & col("staged_at").isNotNull())
        .select(*ACTIVITY.columns)
    )
