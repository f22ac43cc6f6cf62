"""Streaming jobs over listening activity, alone or combined with payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from ritornello.functions.dates import last_closed_month_end, month_label
from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.constraints import is_accepted
from ritornello.operators.joins import selective_join, union_all
from ritornello.operators.ordering import last_row_per_key
from ritornello.operators.payments import has_status
from ritornello.operators.risk import (
    apply_risk_rules,
    filter_lookback,
    get_subscribers_to_score,
)
from ritornello.operators.staging import (
    validate_staged_rows,
    first_staged,
    get_new_customer_days,
)
from ritornello.params import RiskRules
from ritornello.schema import ACTIVITY, ACTIVITY_STAGE, PAYMENTS, SUCCEEDED
from ritornello.sources.files import materialize
from ritornello.sources.tables import load_tables
from ritornello.streaming.jobs import Pace, StreamJob, read_stream, start
from ritornello.streaming.payments import filter_recent_failures
from ritornello.streaming.tables import CustomerTotals, RunningTable

_MEASURES = ("minutes", "activity_rows", "failed_payments")


def staged_activity_table(spark: SparkSession, out_dir: str) -> RunningTable:
    """Return the output table of `start_staged_activity_stream`."""
    schema = "customer_id bigint, activity_date date, minutes int, songs int, staged_at timestamp_ntz"
    return RunningTable(spark, f"{out_dir}/staged_activity", schema, merge=first_staged)


def get_stage_quarantine_table(spark: SparkSession, out_dir: str) -> RunningTable:
    """Return the table of distinct rows rejected by `start_staged_activity_stream`, with the reason in `outcome`."""
    schema = f"{ACTIVITY_STAGE.ddl}, outcome string"
    return RunningTable(
        spark,
        f"{out_dir}/staged_activity_quarantine",
        schema,
        merge=lambda df: df.distinct(),
    )


def start_staged_activity_stream(
    spark: SparkSession, data_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamJob:
    """Start a stream that maintains one row per staged customer-day missing from `activity`.

    Deduplication keeps the earliest staged row, regardless of arrival order. On each startup, quarantined rows are
    revalidated and those whose customer now exists are accepted.
    """
    tables = load_tables(spark, data_dir)
    output_table = staged_activity_table(spark, out_dir)
    quarantine_table = get_stage_quarantine_table(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_staged_rows(batch_df, tables))
        quarantine_table.add(batch_id, validated_df.where(~is_accepted()))
        output_table.add(
            batch_id, get_new_customer_days(validated_df, tables.by_period("activity"))
        )

    if quarantine_table.stored.exists():
        revalidated_df = materialize(
            validate_staged_rows(quarantine_table.read().drop("outcome"), tables)
        )
        if not revalidated_df.where(is_accepted()).isEmpty():
            output_table.rewrite(
                union_all(
                    [
                        output_table.stored.read(),
                        get_new_customer_days(
                            revalidated_df, tables.by_period("activity")
                        ),
                    ]
                )
            )
            quarantine_table.rewrite(revalidated_df.where(~is_accepted()))
    return start(
        read_stream(spark, data_dir, ACTIVITY_STAGE, options),
        process_batch,
        output_table,
        options,
    )


def active_months_table(
    spark: SparkSession, out_dir: str, as_of: date
) -> CustomerTotals:
    """Return the output table of `start_active_months_stream`."""
    return CustomerTotals(
        spark,
        f"{out_dir}/active_months/before-{as_of:%Y-%m}",
        "customer_id bigint, month string, paid boolean, listened boolean",
        {"paid": bool_or, "listened": bool_or},
    )


def start_active_months_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    options: Pace = Pace(),
) -> StreamJob:
    """Start a stream that tracks the closed months in which each customer paid or listened, for cohort retention.

    A payment that arrives before its subscription is counted on the first startup after the subscription arrives.
    """
    tables = load_tables(spark, data_dir)
    output_table = active_months_table(spark, out_dir, as_of)

    def to_monthly_flags(
        df: DataFrame, id_col: str, date_col: str, paid: bool
    ) -> DataFrame:
        closed_months_df = df.where(
            col(date_col) <= last_closed_month_end(as_of)
        ).select(id_col, month_label(date_col).alias("month"))
        return closed_months_df.withColumns(
            {"paid": lit(paid), "listened": lit(not paid)}
        )

    payments_df = read_stream(spark, data_dir, PAYMENTS, options).where(
        has_status(SUCCEEDED)
    )
    activity_df = read_stream(spark, data_dir, ACTIVITY, options).where(
        col("minutes") > 0
    )
    flag_streams = [
        to_monthly_flags(payments_df, "subscription_id", "payment_date", paid=True),
        to_monthly_flags(activity_df, "customer_id", "activity_date", paid=False),
    ]
    output_table.adopt(tables.subscriptions)
    return start(
        union_all(flag_streams),
        lambda batch_df, batch_id: output_table.credit(
            batch_id, batch_df, tables.subscriptions
        ),
        output_table,
        options,
    )


def risk_scores_table(
    spark: SparkSession, out_dir: str, as_of: date, rules: RiskRules = RiskRules()
) -> RunningTable:
    """Return the output table of `start_risk_scores_stream`. A customer's latest score has the most `events`."""
    return RunningTable(
        spark,
        f"{out_dir}/risk_scores/{_format_lookback_key(as_of, rules)}",
        "customer_id bigint, events bigint, avg_minutes double, failed_payments bigint, risk_score int",
        merge=lambda df: last_row_per_key(df, ["customer_id"], ["events"]),
    )


def start_risk_scores_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    rules: RiskRules = RiskRules(),
    options: Pace = Pace(),
) -> StreamJob:
    """Start a stream that maintains a risk score for every current subscriber.

    On each startup, all subscribers are rescored from the running totals. This picks up new and changed subscriptions
    and any payments that arrived before them. Each batch then updates the totals and rescores only its own customers.
    """
    tables = load_tables(spark, data_dir)
    scores_table = risk_scores_table(spark, out_dir, as_of, rules)
    subscribers_df = materialize(
        get_subscribers_to_score(tables, as_of).select(
            "customer_id", "start_date", "end_date", "plan_name"
        )
    )
    totals_table = CustomerTotals(
        spark,
        f"{out_dir}/risk_measures/{_format_lookback_key(as_of, rules)}",
        ", ".join(f"{name} bigint" for name in ("customer_id", *_MEASURES)),
        dict.fromkeys(_MEASURES, F.sum),
    )

    def compute_scores(measures_df: DataFrame) -> DataFrame:
        event_count = (coalesce_zero("activity_rows") + col("failed_payments")).alias(
            "events"
        )
        scored_df = apply_risk_rules(measures_df, as_of, rules)
        return scored_df.select(
            "customer_id", event_count, "avg_minutes", "failed_payments", "risk_score"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.credit(batch_id, batch_df, tables.subscriptions)
        batch_customers_df = (
            totals_table.added_by(batch_id).select("customer_id").dropna()
        )
        affected_df = selective_join(
            subscribers_df,
            batch_customers_df,
            ["customer_id"],
            "left_semi",
            spread_by=["customer_id"],
        )
        scores_table.add(
            batch_id,
            compute_scores(
                affected_df.join(
                    totals_table.read_for(batch_customers_df), "customer_id"
                )
            ),
        )

    totals_table.adopt(tables.subscriptions)
    scores_table.stored.replace(
        compute_scores(subscribers_df.join(totals_table.read(), "customer_id", "left"))
    )
    failures_df = filter_recent_failures(
        read_stream(spark, data_dir, PAYMENTS, options), as_of, rules
    )
    recent_activity_df = filter_lookback(
        read_stream(spark, data_dir, ACTIVITY, options),
        "activity_date",
        as_of,
        rules.activity_days,
    )
    activity_measures_df = recent_activity_df.select(
        "customer_id", "minutes", lit(1).alias("activity_rows")
    )
    return start(
        union_all([failures_df, activity_measures_df]),
        process_batch,
        scores_table,
        options,
    )


def _format_lookback_key(as_of: date, rules: RiskRules) -> str:
    return f"{as_of}-{rules.activity_days}d-{rules.failed_days}d"
