"""Streaming jobs over payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ritornello.operators.billing import with_revenue_split
from ritornello.operators.ordering import last_row_per_key
from ritornello.operators.payments import earnings_aggregates, has_status
from ritornello.operators.risk import filter_lookback
from ritornello.params import BillingRules, RiskRules
from ritornello.schema import FAILED, PAYMENTS
from ritornello.sources.tables import load_tables
from ritornello.streaming.jobs import Pace, StreamJob, read_stream, start
from ritornello.streaming.tables import CustomerTotals, RunningTable

_DAILY_REVENUE_KEYS = ["payment_date", "currency"]


def daily_revenue_table(spark: SparkSession, out_dir: str) -> RunningTable:
    """Return the output table of `start_daily_revenue_stream`. A day's latest totals have the most `attempts`."""
    return RunningTable(
        spark,
        f"{out_dir}/daily_revenue",
        "payment_date date, currency string, attempts bigint, failures bigint, "
        "gross_revenue decimal(20,2), royalty decimal(20,2), margin decimal(20,2)",
        merge=lambda df: last_row_per_key(df, _DAILY_REVENUE_KEYS, ["attempts"]),
    )


def start_daily_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: BillingRules = BillingRules(),
    pace: Pace = Pace(),
) -> StreamJob:
    """Start a stream that aggregates attempts, failures, revenue, royalty and margin by day and currency.

    A late-arriving payment updates the totals for its payment date. The aggregates are small enough for Spark's state
    store, and each batch emits only the rows that changed.
    """
    output_table = daily_revenue_table(spark, out_dir)
    totals_df = (
        with_revenue_split(read_stream(spark, data_dir, PAYMENTS, pace), rules)
        .groupBy(*_DAILY_REVENUE_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(has_status(FAILED)).alias("failures"),
            *earnings_aggregates(),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not output_table.add(batch_id, batch_df):
            # Spark commits state only when the batch is evaluated, so a replayed batch still needs an action.
            batch_df.write.format("noop").mode("append").save()

    return start(totals_df, process_batch, output_table, pace)


def failed_payments_table(
    spark: SparkSession, out_dir: str, as_of: date, rules: RiskRules = RiskRules()
) -> CustomerTotals:
    """Return the output table of `start_failed_payments_stream`."""
    return CustomerTotals(
        spark,
        f"{out_dir}/failed_payments/{as_of}-{rules.failed_days}d",
        "customer_id bigint, failed_payments bigint, first_failed date, last_failed date",
        {"failed_payments": F.sum, "first_failed": F.min, "last_failed": F.max},
    )


def start_failed_payments_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    rules: RiskRules = RiskRules(),
    pace: Pace = Pace(),
) -> StreamJob:
    """Start a stream that tracks customers with failed payments in the risk lookback window.

    A payment that arrives before its subscription is counted on the first startup after the subscription arrives.
    """
    tables = load_tables(spark, data_dir)
    output_table = failed_payments_table(spark, out_dir, as_of, rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_columns = dict.fromkeys(
            ("first_failed", "last_failed"), col("payment_date")
        )
        output_table.credit(
            batch_id, batch_df.withColumns(date_columns), tables.subscriptions
        )

    output_table.adopt(tables.subscriptions)
    return start(
        filter_recent_failures(
            read_stream(spark, data_dir, PAYMENTS, pace), as_of, rules
        ),
        process_batch,
        output_table,
        pace,
    )


def filter_recent_failures(
    payments_df: DataFrame, as_of: date, rules: RiskRules
) -> DataFrame:
    """Return the failed payments in the lookback window, each with a `failed_payments` count of 1.

    Apply this to the stream itself: a filter inside a micro-batch is not pushed down to the file scan.
    """
    recent_df = filter_lookback(
        payments_df.where(has_status(FAILED)), "payment_date", as_of, rules.failed_days
    )
    return recent_df.select(
        "subscription_id", "payment_date", lit(1).alias("failed_payments")
    )
