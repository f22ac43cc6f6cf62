"""Validate exported tables against their constraints and load them into the warehouse."""

from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from ritornello.operators import constraints
from ritornello.operators.joins import union_all
from ritornello.plans.concurrency import run_concurrently
from ritornello.schema import BASE_TABLES, SPECS, TableSpec
from ritornello.sources.store import LOADED
from ritornello.sources.tables import Tables, get_warehouse_table

_OUTCOMES = (LOADED, constraints.INVALID, constraints.ORPHAN, constraints.DUPLICATE)


def load_warehouse(
    spark: SparkSession, exports: Tables, root: str, strict: bool = False
) -> DataFrame:
    """Overwrite the warehouse base tables with the valid exported rows and return outcome counts per table.

    Parent tables load first and child tables are validated against the loaded rows, so rejections cascade. Rejected
    rows are quarantined per table. Use `load_tables(spark, root)` to read the warehouse afterwards.

    By default, required columns are assumed to be non-null and primary keys unique. Set `strict` to validate these
    too, for sources that do not guarantee them.
    """
    # Open every export up front so a missing table or column fails the load before anything is written.
    run_concurrently(spark, exports.__getitem__, [spec.name for spec in BASE_TABLES])
    warehouse = Tables(
        lambda name: get_warehouse_table(spark, root, SPECS[name]).read()
    )

    def load_table(name: str) -> None:
        get_warehouse_table(spark, root, SPECS[name]).replace(
            classify_rows(exports[name], SPECS[name], warehouse, strict)
        )

    sorter = TopologicalSorter(
        {spec.name: [key.parent for key in spec.foreign_keys] for spec in BASE_TABLES}
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        run_concurrently(spark, load_table, ready_tables)
        sorter.done(*ready_tables)
    return count_load_outcomes(spark, root)


def classify_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Tables, strict: bool = False
) -> DataFrame:
    """Add an `outcome` column: invalid, orphan, duplicate (of a loaded row with a lower ID) or loaded.

    With `strict`, also mark rows with a null in a required column as invalid and deduplicate on the primary key.
    """
    null_checks = [
        isnull(field.name) for field in spec.fields if strict and field.required
    ]
    classified_df = (
        constraints.reject(
            constraints.mark_accepted(df), null_checks, constraints.INVALID
        )
        .transform(constraints.reject_invalid, spec.fields)
        .transform(constraints.reject_orphans, spec, parent_tables, spec.primary_key)
    )
    if strict:
        with_tiebreaker_df = classified_df.withColumn("_content", struct(*spec.columns))
        pk_spec = replace(spec, unique_keys={"primary": spec.primary_key})
        classified_df = constraints.reject_repeats(
            with_tiebreaker_df, pk_spec, "_content", sample_from=df
        ).drop("_content")
    return constraints.reject_repeats(
        classified_df, spec, spec.id_column, sample_from=df
    )


def count_load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Return the input row count and the count per outcome for each warehouse base table."""
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in _OUTCOMES
    ]
    return union_all(
        get_warehouse_table(spark, root, spec)
        .records()
        .agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("rows_read"),
            *outcome_counts,
        )
        for spec in BASE_TABLES
    )
