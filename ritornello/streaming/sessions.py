"""Streaming jobs over sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, max_by, struct, when

from ritornello.functions.dates import truncate_to_hour
from ritornello.operators.joins import salt_buckets_from_counts, selective_join
from ritornello.operators.sessions import (
    count_concurrent_sessions,
    session_limits,
    has_duration,
)
from ritornello.operators.sizing import get_shuffle_partitions
from ritornello.schema import SESSIONS
from ritornello.sources.files import materialize
from ritornello.sources.tables import load_tables
from ritornello.streaming.jobs import Pace, StreamJob, read_stream, start
from ritornello.streaming.tables import AppendOnlyLog, RunningTable

_HOURLY_USAGE_KEYS = ["hour_start", "device"]


def device_usage_table(spark: SparkSession, out_dir: str) -> RunningTable:
    """Return the output table of `start_device_usage_stream`."""
    schema = (
        "hour_start timestamp_ntz, device string, sessions bigint, customers bigint"
    )
    return RunningTable(spark, f"{out_dir}/device_usage", schema, merge=_sum_usage)


def start_device_usage_stream(
    spark: SparkSession, data_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamJob:
    """Start a stream that maintains session counts and exact distinct customer counts per clock hour and device.

    A log records the customers already counted for each hour and device, so a batch adds only new ones.
    """
    usage_table = device_usage_table(spark, out_dir)
    visit_log = AppendOnlyLog(
        spark,
        f"{out_dir}/device_visits",
        "hour_start timestamp_ntz, device string, customer_id bigint, sessions bigint, is_first boolean",
        time="hour_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visit_log.add(batch_id, _aggregate_hourly_visits(batch_df, visit_log.read()))
        batch_visits_df = visit_log.added_by(batch_id).withColumn(
            "customers", col("is_first").cast("bigint")
        )
        usage_table.add(batch_id, _sum_usage(batch_visits_df))

    stream_df = read_stream(spark, data_dir, SESSIONS, options)
    return start(
        stream_df.select(
            truncate_to_hour("started_at").alias("hour_start"), "device", "customer_id"
        ),
        process_batch,
        usage_table,
        options,
    )


def session_limit_alerts_table(spark: SparkSession, out_dir: str) -> RunningTable:
    """Return the output table of `start_session_limit_alerts_stream`."""
    return RunningTable(
        spark,
        f"{out_dir}/session_limit_alerts",
        "session_id bigint, subscription_id bigint, started_at timestamp_ntz, running bigint, max_sessions int",
        merge=lambda df: df.groupBy("session_id", "subscription_id", "started_at").agg(
            F.max("running").alias("running"),
            max_by("max_sessions", "running").alias("max_sessions"),
        ),
    )


def start_session_limit_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamJob:
    """Start a stream that alerts on each session whose start exceeds its subscription's concurrent session limit.

    A late-arriving session can push later ones over the limit, so each batch recomputes concurrency for its
    subscriptions over the time span its sessions cover. Counts never decrease, and alerts are never retracted. Sessions
    that arrive before their subscription are counted on the first startup after the subscription arrives.
    """
    limits_df = session_limits(load_tables(spark, data_dir))
    alerts_table = session_limit_alerts_table(spark, out_dir)
    session_log = AppendOnlyLog(
        spark,
        f"{out_dir}/session_times",
        "session_id bigint, subscription_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "is_active boolean",
        time="ended_at",
        partition_by=["is_active"],
    )
    pending_table = RunningTable(
        spark,
        f"{out_dir}/session_spans_without_limit",
        "subscription_id bigint, span_start timestamp_ntz, span_end timestamp_ntz",
        merge=_merge_spans,
    )

    def with_limits(spans: DataFrame) -> DataFrame:
        return materialize(
            selective_join(
                limits_df, spans, ["subscription_id"], spread_by=["subscription_id"]
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by subscription so that a scan for a few subscriptions can skip unrelated Parquet pages.
        session_log.add(
            batch_id, batch_df.sortWithinPartitions("is_active", "subscription_id")
        )
        session_spans_df = session_log.added_by(batch_id).withColumnsRenamed(
            {"started_at": "span_start", "ended_at": "span_end"}
        )
        spans = materialize(
            _merge_spans(session_spans_df, count("*").alias("arrivals"))
        )
        matched_df = with_limits(spans)
        pending_table.add(
            batch_id,
            spans.drop("arrivals").join(matched_df, "subscription_id", "left_anti"),
        )
        salt_buckets = salt_buckets_from_counts(
            matched_df, "subscription_id", "arrivals"
        )
        alerts_table.add(
            batch_id,
            _find_alerts_in_spans(
                matched_df,
                session_log.read(),
                session_log.added_before(batch_id),
                salt_buckets,
            ),
        )

    # Recomputing a span's alerts is idempotent, so a crash between the two rewrites is safe.
    if (
        pending_table.stored.exists()
        and not (resolved_df := with_limits(pending_table.read())).isEmpty()
    ):
        backfilled_alerts_df = _find_alerts_in_spans(
            resolved_df, session_log.read(), sample_from=session_log.read(), crowded={}
        )
        alerts_table.rewrite(
            alerts_table.stored.read().unionByName(backfilled_alerts_df)
        )
        pending_table.rewrite(
            pending_table.stored.read().join(
                resolved_df, "subscription_id", "left_anti"
            )
        )

    stream_df = read_stream(spark, data_dir, SESSIONS, options).where(has_duration())
    # Partition open sessions separately so that a batch can skip all other old files by their maximum `ended_at`.
    session_times_df = stream_df.drop("customer_id", "ip_address", "device").withColumn(
        "is_active", col("ended_at").isNull()
    )
    return start(session_times_df, process_batch, alerts_table, options)


def _aggregate_hourly_visits(
    sessions_df: DataFrame, previous_visits_df: DataFrame
) -> DataFrame:
    """Count a batch's sessions per hour, device and customer, flagging combinations not seen in earlier batches."""
    visit_keys = [*_HOURLY_USAGE_KEYS, "customer_id"]
    earliest_hour = sessions_df.agg(F.min("hour_start")).scalar()
    counted_df = previous_visits_df.where(
        col("is_first") & (col("hour_start") >= earliest_hour)
    )
    # Join on structs for null-safe equality, since the device can be null.
    return (
        sessions_df.groupBy(*visit_keys)
        .agg(count("*").alias("sessions"))
        .join(
            counted_df.select(struct(*visit_keys).alias("counted")),
            struct(*visit_keys) == col("counted"),
            "left",
        )
        .select(*visit_keys, "sessions", col("counted").isNull().alias("is_first"))
    )


def _sum_usage(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_HOURLY_USAGE_KEYS).agg(
        F.sum("sessions").alias("sessions"), F.sum("customers").alias("customers")
    )


def _merge_spans(spans: DataFrame, *totals: Column) -> DataFrame:
    """Merge each subscription's spans into a single span that covers them all. A null end means open-ended."""
    return spans.groupBy("subscription_id").agg(
        F.min("span_start").alias("span_start"),
        when(every(col("span_end").isNotNull()), F.max("span_end")).alias("span_end"),
        *totals,
    )


def _find_alerts_in_spans(
    spans: DataFrame,
    sessions_df: DataFrame,
    sample_from: DataFrame,
    crowded: Mapping[int, int],
) -> DataFrame:
    """Return the sessions that start within their subscription's span and exceed its concurrent session limit.

    `spans` must be materialized and include `max_sessions`. `crowded` maps known hot subscriptions to their salt bucket
    counts. Time slicing takes several passes, so their sessions are materialized separately first; all other sessions
    are read and joined once. Only `sample_from` is sampled for additional hot keys.
    """
    is_hot_key = col("subscription_id").isin(*crowded)
    is_regular = _ends_after_earliest_span_start(spans) & ~is_hot_key
    sample_from = sample_from.where(is_regular)
    # The concurrency count sorts the joined sessions in the same task. A shuffle hash join on the spans, which have one
    # row per subscription, avoids two extra sorts.
    regular_sessions_df = _find_sessions_overlapping_spans(
        spans.hint("shuffle_hash"), sessions_df.where(is_regular), sample_from
    )
    concurrency_df = count_concurrent_sessions(regular_sessions_df, sample_from)
    if crowded:
        hot_spans_df = materialize(spans.where(is_hot_key))
        hot_sessions_df = materialize(
            _find_sessions_overlapping_spans(
                hot_spans_df,
                sessions_df.where(
                    _ends_after_earliest_span_start(hot_spans_df) & is_hot_key
                ),
            )
        )
        num_slices = min(
            sum(crowded.values()), get_shuffle_partitions(spans.sparkSession)
        )
        concurrency_df = concurrency_df.unionByName(
            count_concurrent_sessions(hot_sessions_df, slices=num_slices)
        )
    return concurrency_df.where(col("running") > col("max_sessions"))


def _find_sessions_overlapping_spans(
    spans: DataFrame, sessions_df: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the sessions that overlap their subscription's span, with `max_sessions` set if they start within it."""
    overlaps_span = _is_open_at("ended_at", col("span_start")) & _is_open_at(
        "span_end", col("started_at")
    )
    overlapping_df = selective_join(
        sessions_df,
        spans,
        ["subscription_id"],
        where=overlaps_span,
        spread_by=["session_id"],
        sample_from=sample_from,
    )
    # Sessions that started before the span count towards the others' concurrency, but their own counts are incomplete,
    # so they get a null limit.
    limit = when(col("started_at") >= col("span_start"), col("max_sessions"))
    return overlapping_df.select(*sessions_df.columns, limit.alias("max_sessions"))


def _ends_after_earliest_span_start(spans: DataFrame) -> Column:
    return _is_open_at("ended_at", spans.agg(F.min("span_start")).scalar())


def _is_open_at(end_col: str, timestamp: Column) -> Column:
    return col(end_col).isNull() | (col(end_col) > timestamp)
