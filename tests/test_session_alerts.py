"""Test that the alert stream isolates hot subscription keys without rescanning the remaining sessions."""

import re
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ritornello.operators.joins import HotKeys
from ritornello.queries.streams import stream_session_limit_alerts
from ritornello.queries.streams_sql import STREAM_SESSION_LIMIT_ALERTS
from tests.building import write_exports
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)

PLANS = [(1, "Solo", 0, 1), (2, "No limit", 0, None)]


def term(subscription_id: int | None, plan_id: int = 1) -> tuple:
    return subscription_id, 1, plan_id, date(2026, 1, 1), None, "active"


def session(
    session_id: int | None, subscription_id: int | None, start: int, end: int | None
) -> tuple:
    started_at, ended_at = (
        None if n is None else datetime(2026, 6, 1) + timedelta(minutes=n)
        for n in (start, end)
    )
    return session_id, 1, subscription_id, started_at, ended_at, None, None, end is None


def test_batch_is_scanned_once_for_spans_and_split_by_hot_key_for_counts(
    spark, as_if_large, tmp_path, monkeypatch
):
    executed_plans = []
    original_write = DataFrameWriter.parquet
    original_sample = HotKeys._sample

    def write_spy(writer, path):
        executed_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def sample_spy(df, *args):
        executed_plans.append(get_executed_plan(df))
        return original_sample(df, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(HotKeys, "_sample", sample_spy)
    sessions = [session(n, 1 if n % 2 else n % 40 + 2, n, n + 50) for n in range(200)]
    tables = {
        "service_plans": PLANS,
        "subscriptions": [term(n) for n in range(42)],
        "sessions": sessions,
    }
    data_dir = write_exports(tmp_path / "in", tables)
    alerts = stream_session_limit_alerts(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert_matches_sql(alerts, STREAM_SESSION_LIMIT_ALERTS, data_dir)

    scans = re.findall(
        r"FileScan parquet .*/session_times/.*PushedFilters: (.*)",
        "\n".join(executed_plans),
    )
    full_scans = [
        filters for filters in scans if "EqualTo(subscription_id,1)" not in filters
    ]
    non_hot_key_scans = [
        filters for filters in scans if "Not(EqualTo(subscription_id,1))" in filters
    ]
    assert len(full_scans) == len(non_hot_key_scans) == 1
    files = list((tmp_path / "out" / "session_times").rglob("*.parquet"))
    ids_per_file = [
        pq.ParquetFile(file).read()["subscription_id"].to_pylist() for file in files
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


def test_late_sessions_are_counted_when_hot_keys_change_between_batches(
    large_spark, tmp_path
):
    rng, session_ids = Random(0), iter(range(1000))
    data_dir = write_exports(
        tmp_path / "in",
        {"service_plans": PLANS, "subscriptions": [term(1), term(2), term(3)]},
    )
    for part, session_counts in enumerate([{1: 60, 2: 5, 3: 2}, {1: 3, 2: 60, 3: 2}]):
        starts = [
            (key, rng.randrange(300))
            for key, count in session_counts.items()
            for _ in range(count)
        ]
        sessions = [
            session(
                next(session_ids), key, start, rng.choice([None, start + 5, start + 40])
            )
            for key, start in starts
        ]
        write_exports(tmp_path / "in", {"sessions": sessions}, str(part))
        alerts = stream_session_limit_alerts(
            large_spark, data_dir, out_dir=str(tmp_path / "out")
        )
        assert_matches_sql(alerts, STREAM_SESSION_LIMIT_ALERTS, data_dir)


@pytest.mark.parametrize("size", ["spark", "large_spark"])
def test_handles_null_keys_duplicate_ids_and_zero_length_sessions(
    request, tmp_path, size
):
    sessions = [
        *(session(n, key, n, None) for n in range(20) for key in (None, 1, 2, 9)),
        *[session(100, 3, 0, 10)] * 2,
        session(None, 3, 5, 6),
        session(101, 3, 7, 7),
    ]
    subscriptions = [term(1), term(2, plan_id=2), term(3), term(None)]
    data_dir = write_exports(
        tmp_path / "in",
        {"service_plans": PLANS, "subscriptions": subscriptions, "sessions": sessions},
    )
    alerts = stream_session_limit_alerts(
        request.getfixturevalue(size), data_dir, out_dir=str(tmp_path / "out")
    )
    expected = [*((n, 1, n + 1) for n in range(1, 20)), (100, 3, 2), (None, 3, 3)]
    assert_same_rows(
        collect_rows(alerts, "session_id", "subscription_id", "running"), expected
    )
