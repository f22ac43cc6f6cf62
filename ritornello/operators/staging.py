"""Parse and validate raw feeds: staged listening activity and JSON messages from the apps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ritornello.functions.dates import filter_by_dates
from ritornello.functions.numbers import integer_divide
from ritornello.functions.payloads import has_value, parse_json_object, try_cast_variant
from ritornello.operators import constraints
from ritornello.operators.joins import selective_join
from ritornello.operators.ordering import first_row_per_key
from ritornello.operators.sizing import repartition_small_input
from ritornello.schema import ACTIVITY_STAGE, Field
from ritornello.sources.tables import Tables, default_value

MINUTES_PER_SONG = 3

_CUSTOMER_DAY_KEY = ["customer_id", "activity_date"]


def validate_staged_rows(staged_df: DataFrame, parent_tables: Tables) -> DataFrame:
    """Deduplicate staged rows and add an `outcome`: missing value, invalid minutes, unknown customer, or loaded."""
    return (
        constraints.mark_accepted(staged_df.distinct())
        .transform(constraints.reject_missing, ACTIVITY_STAGE.fields)
        .transform(constraints.reject_invalid, ACTIVITY_STAGE.fields)
        .transform(
            constraints.reject_orphans,
            ACTIVITY_STAGE,
            parent_tables,
            ACTIVITY_STAGE.columns,
        )
    )


def first_staged(rows: DataFrame) -> DataFrame:
    """Keep the earliest staged row per customer and day, breaking ties by most minutes, and add a `songs` count."""
    sortable_df = rows.select(
        *_CUSTOMER_DAY_KEY, "staged_at", (-col("minutes")).alias("_shortness")
    )
    minutes = -col("_shortness")
    return first_row_per_key(
        sortable_df, _CUSTOMER_DAY_KEY, ["staged_at", "_shortness"]
    ).select(
        *_CUSTOMER_DAY_KEY,
        minutes.alias("minutes"),
        integer_divide(minutes, MINUTES_PER_SONG).cast("int").alias("songs"),
        "staged_at",
    )


def get_new_customer_days(validated_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return accepted rows from `validate_staged_rows` for new customer-days, deduplicated with `first_staged`.

    Only the staged dates are read from `activity_df`, and only rows matching staged customer-days are shuffled, so a
    late-arriving row adds at most its own date to the work.
    """
    accepted_df = validated_df.where(constraints.is_accepted())
    staged_dates = [
        day for (day,) in accepted_df.select("activity_date").distinct().collect()
    ]
    existing_df = filter_by_dates(activity_df, "activity_date", staged_dates)
    staged_keys_df = accepted_df.select(*_CUSTOMER_DAY_KEY).distinct()
    matched_df = selective_join(
        existing_df,
        staged_keys_df,
        _CUSTOMER_DAY_KEY,
        "left_semi",
        spread_by=["activity_id"],
    )
    return first_staged(accepted_df).join(
        matched_df.select(*_CUSTOMER_DAY_KEY).distinct(), _CUSTOMER_DAY_KEY, "left_anti"
    )


def parse_messages(messages_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each payload into the given fields, apply defaults for omitted keys, and run row-level validation.

    The `outcome` is malformed if the payload is not a JSON object or a value can't be cast to its type, missing if a
    required value is null, invalid if a value violates a constraint, and loaded otherwise.
    """
    payload = col("_sent")
    field_exprs = {
        field.name: when(
            payload[field.name].isNull(), default_value(field, col("received_at"))
        ).otherwise(try_cast_variant(payload[field.name], field.type))
        for field in fields
    }
    parsed_df = repartition_small_input(messages_df, "message_id").withColumn(
        "_sent", parse_json_object(col("payload"), list(field_exprs))
    )
    malformed_conditions = [
        payload.isNull(),
        *(has_value(payload[name]) & col(name).isNull() for name in field_exprs),
    ]
    return (
        constraints.mark_accepted(parsed_df.withColumns(field_exprs))
        .transform(constraints.reject, malformed_conditions, constraints.MALFORMED)
        .transform(constraints.reject_missing, fields)
        .transform(constraints.reject_invalid, fields)
        .select("message_id", "payload", *field_exprs, "outcome")
    )
