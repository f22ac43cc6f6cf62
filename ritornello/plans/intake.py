"""Ingest raw app messages into warehouse tables.

Every record stores its source message ID, and rejected records also store the payload. The table itself therefore
tracks which messages have been processed, making ingestion idempotent when a message is redelivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ritornello.operators.constraints import (
    is_accepted,
    reject_orphans,
    reject_repeats,
    reject_taken,
)
from ritornello.operators.joins import selective_join, union_all
from ritornello.operators.ordering import assign_ids, last_row_per_key
from ritornello.operators.staging import parse_messages
from ritornello.schema import SUBSCRIPTIONS, TableSpec
from ritornello.sources.files import materialize
from ritornello.sources.store import ValidatedTable
from ritornello.sources.tables import Tables, get_warehouse_table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def get_intake_table(spark: SparkSession, root: str, spec: TableSpec) -> ValidatedTable:
    """Return a warehouse table with source message columns, plus agreement columns for subscriptions."""
    agreement_ddl = (
        ", agreement_id bigint, term_no int" if spec is SUBSCRIPTIONS else ""
    )
    return get_warehouse_table(
        spark,
        root,
        spec,
        extra=f"message_id bigint, payload string, action string{agreement_ddl}",
    )


def append_messages(
    tables: Tables, spec: TableSpec, target_table: ValidatedTable
) -> None:
    """Append a row for each new valid message, assigning the next IDs in send order. Quarantine rejected messages."""
    fields = [field for field in spec.fields if field.name != spec.id_column]
    new_messages_df = _get_table_messages(tables, spec).join(
        _get_message_ids(target_table.records()), "message_id", "left_anti"
    )
    parsed_df = materialize(parse_messages(new_messages_df, fields))
    validated_df = (
        reject_orphans(parsed_df, spec, tables, ["message_id"])
        .transform(reject_taken, spec, target_table.read(), ["message_id"])
        .transform(reject_repeats, spec, "message_id", sample_from=parsed_df)
    )
    with_ids_df = assign_ids(
        validated_df,
        spec.id_column,
        [~is_accepted(), "message_id"],
        target_table.stored.next_id(spec.id_column),
    )
    target_table.append(
        with_ids_df.select(
            *(when(is_accepted(), col(name)).alias(name) for name in spec.columns),
            "message_id",
            when(~is_accepted(), col("payload")).alias("payload"),
            "outcome",
        )
    )


def read_message_outcomes(table: ValidatedTable) -> DataFrame:
    """Return each message processed by `append_messages` with its outcome and, if loaded, its column values."""
    return (
        table.records()
        .where(col("message_id").isNotNull())
        .select("message_id", "outcome", *table.spec.columns)
    )


def upsert_messages(
    tables: Tables, spec: TableSpec, target_table: ValidatedTable
) -> None:
    """Upsert rows from messages that contain a full record, including its primary key.

    The most recently sent valid message is applied regardless of arrival order: an existing row is only updated by a
    message newer than its source message. Only changed rows and newly rejected messages are written.
    """
    primary_key = spec.id_column
    existing_df = target_table.records().where(is_accepted())
    quarantine_df = target_table.quarantine()
    candidates_df = _get_table_messages(tables, spec).join(
        _get_message_ids(quarantine_df), "message_id", "left_anti"
    )
    validated_df = reject_orphans(
        materialize(parse_messages(candidates_df, spec.fields)),
        spec,
        tables,
        ["message_id"],
    )
    latest_df = materialize(
        last_row_per_key(
            validated_df.where(is_accepted()).drop("payload"),
            [primary_key],
            ["message_id"],
        )
    )
    matched_df = selective_join(
        existing_df,
        latest_df.select(primary_key),
        [primary_key],
        "left_semi",
        spread_by=[primary_key],
    )
    lineage_columns = existing_df.drop(*latest_df.columns, "payload", "action").columns
    existing_versions_df = matched_df.select(
        primary_key, *lineage_columns, col("message_id").alias("stored_message_id")
    )
    changes_df = (
        latest_df.join(
            existing_versions_df.withColumn("action", lit(UPDATED)), primary_key, "left"
        )
        .where(
            col("stored_message_id").isNull()
            | (col("message_id") > col("stored_message_id"))
        )
        .drop("stored_message_id")
        .fillna({"action": INSERTED})
    )
    upsert_df = materialize(
        union_all(
            [
                changes_df,
                validated_df.where(~is_accepted()).select(
                    "message_id", "payload", "outcome"
                ),
            ]
        )
    )
    if not upsert_df.isEmpty():
        target_table.upsert(upsert_df)


def read_upserted_rows(table: ValidatedTable) -> DataFrame:
    """Return accepted rows with the last action applied by `upsert_messages` and the source message ID."""
    accepted_df = table.records().where(is_accepted())
    return accepted_df.select(
        *table.spec.columns, coalesce("action", lit(KEPT)).alias("action"), "message_id"
    )


def _get_table_messages(tables: Tables, spec: TableSpec) -> DataFrame:
    return (
        tables.intake_messages.where(col("target_table") == spec.name)
        .drop("target_table")
        .distinct()
    )


def _get_message_ids(records_df: DataFrame) -> DataFrame:
    return records_df.select("message_id").where(col("message_id").isNotNull())
