"""The streams reach the same tables in any order of arrival, and across stops, crashes and compactions."""

import time
from datetime import date, datetime
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ritornello.queries import streams, streams_sql
from ritornello.queries.defaults import CUTOFF
from ritornello.streaming import engagement, payments, sessions, tables
from ritornello.streaming.engagement import get_stage_quarantine_table
from ritornello.streaming.jobs import Pace
from ritornello.streaming.payments import start_daily_revenue_stream
from ritornello.streaming.tables import AppendOnlyLog, RunningTable
from tests.building import write_exports
from tests.comparing import assert_matches_sql, collect_rows, get_reference_sql

STREAMED_TABLES = {
    streams.stream_activity_load: ["activity_stage"],
    streams.stream_daily_revenue: ["payments"],
    streams.stream_failed_payments: ["payments"],
    streams.stream_risk_scores: ["payments", "activity"],
    streams.stream_active_months: ["payments", "activity"],
    streams.stream_device_usage: ["sessions"],
    streams.stream_session_limit_alerts: ["sessions"],
}

READERS = {
    streams.stream_activity_load: engagement.staged_activity_table,
    streams.stream_daily_revenue: payments.daily_revenue_table,
    streams.stream_failed_payments: partial(
        payments.failed_payments_table, as_of=CUTOFF
    ),
    streams.stream_risk_scores: partial(engagement.risk_scores_table, as_of=CUTOFF),
    streams.stream_active_months: partial(engagement.active_months_table, as_of=CUTOFF),
    streams.stream_device_usage: sessions.device_usage_table,
    streams.stream_session_limit_alerts: sessions.session_limit_alerts_table,
}

LATE_ARRIVING_PARENT_TABLES = {
    streams.stream_activity_load: "customers",
    streams.stream_failed_payments: "subscriptions",
    streams.stream_risk_scores: "subscriptions",
    streams.stream_active_months: "subscriptions",
    streams.stream_session_limit_alerts: "subscriptions",
}


def inject_failure_after_write(monkeypatch, batch_to_crash: int) -> None:
    """Make a batch fail after its first write, when Spark has not yet recorded it as done."""
    add = RunningTable.add

    def add_and_crash(table, batch_id, rows):
        stored = add(table, batch_id, rows)
        if batch_id == batch_to_crash:
            raise RuntimeError("crashed")
        return stored

    monkeypatch.setattr(RunningTable, "add", add_and_crash)


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_a_stream_survives_disorder_a_crash_and_compaction(
    spark, awkward, awkward_dir, tmp_path, monkeypatch, query
):
    streamed = {
        name: Random(0).sample(awkward[name], len(awkward[name]))
        for name in STREAMED_TABLES[query]
    }
    data_dir = write_exports(
        tmp_path / "in",
        {name: rows for name, rows in awkward.items() if name not in streamed},
    )

    def arrive(part: str, rows: slice) -> None:
        write_exports(
            tmp_path / "in",
            {name: shuffled[rows] for name, shuffled in streamed.items()},
            part,
        )

    def run():
        return query(
            spark, data_dir, out_dir=str(tmp_path / "out"), pace=Pace(files_per_batch=1)
        )

    arrive("first", slice(0, 250))
    arrive("second", slice(250, -20))
    with monkeypatch.context() as patched:
        inject_failure_after_write(patched, batch_to_crash=1)
        with pytest.raises(StreamingQueryException, match="crashed"):
            run()
    arrive("stragglers", slice(-20, None))
    monkeypatch.setattr(tables, "LOADS_BEFORE_COMPACTION", 2)
    run()
    assert_matches_sql(run(), get_reference_sql(query), awkward_dir)

    table = READERS[query](spark, str(tmp_path / "out"))
    assert len(table.stored.live_loads()) == 1
    assert_matches_sql(
        table.read().drop("events"), get_reference_sql(query), awkward_dir
    )


@pytest.mark.parametrize(
    "query", LATE_ARRIVING_PARENT_TABLES, ids=lambda query: query.__name__
)
def test_rows_that_come_before_their_parent_count_once_it_is_there(
    spark, awkward, awkward_dir, tmp_path, query
):
    parent = LATE_ARRIVING_PARENT_TABLES[query]
    data_dir = write_exports(
        tmp_path / "in", {**awkward, parent: awkward[parent][1::2]}
    )
    query(spark, data_dir, out_dir=str(tmp_path / "out"))
    write_exports(tmp_path / "in", {parent: awkward[parent][::2]}, part="late")
    assert_matches_sql(
        query(spark, data_dir, out_dir=str(tmp_path / "out")),
        get_reference_sql(query),
        awkward_dir,
    )


def test_a_log_of_many_batches_is_read_from_a_bounded_number_of_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_BEFORE_COMPACTION", 3)
    log = AppendOnlyLog(spark, str(tmp_path), "id bigint", time="id")
    for batch_id in range(14):
        assert [
            log.add(batch_id, spark.range(batch_id, batch_id + 1)) for _ in range(2)
        ] == [True, False]
        assert len({Path(name).parent for name in log.read().inputFiles()}) <= 6
    assert sorted(collect_rows(log.read())) == [
        (n,) for n in range(14)
    ] and collect_rows(log.added_by(13)) == [(13,)]


def test_rejected_staged_rows_are_quarantined_with_their_reason(
    spark, awkward_dir, tmp_path
):
    streams.stream_activity_load(spark, awkward_dir, out_dir=str(tmp_path))
    expected = """
        SELECT DISTINCT *, CASE WHEN customer_id IS NULL OR activity_date IS NULL OR minutes IS NULL THEN 'missing'
                                WHEN minutes NOT BETWEEN 0 AND 32767 THEN 'invalid'
                                WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan' END AS outcome
        FROM activity_stage WHERE outcome IS NOT NULL"""
    assert_matches_sql(
        get_stage_quarantine_table(spark, str(tmp_path)).read(), expected, awkward_dir
    )


def test_another_cutoff_does_not_resume_the_first_ones_totals(
    spark, awkward_dir, tmp_path
):
    streams.stream_failed_payments(
        spark, awkward_dir, out_dir=str(tmp_path), as_of=date(2025, 1, 1)
    )
    failures = streams.stream_failed_payments(spark, awkward_dir, out_dir=str(tmp_path))
    assert_matches_sql(failures, streams_sql.STREAM_FAILED_PAYMENTS, awkward_dir)


def test_a_late_session_raises_alerts_for_those_that_started_during_it(spark, tmp_path):
    def session(session_id: int, start: int, end: int) -> tuple:
        return (
            session_id,
            1,
            1,
            datetime(2026, 6, 1, start),
            datetime(2026, 6, 1, end),
            None,
            None,
            False,
        )

    def alerts_after(part: str, *sessions: tuple) -> list[tuple]:
        write_exports(tmp_path, {"sessions": sessions}, part)
        alerts = streams.stream_session_limit_alerts(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )
        return sorted(collect_rows(alerts, "session_id", "running"))

    term = (1, 1, 1, date(2026, 1, 1), None, "active")
    write_exports(
        tmp_path, {"service_plans": [(1, "Solo", 0, 1)], "subscriptions": [term]}
    )
    assert alerts_after(
        "on time",
        session(1, 1, 3),
        session(2, 2, 6),
        session(3, 7, 8),
        session(4, 9, 10),
    ) == [(2, 2)]
    assert alerts_after("late", session(5, 5, 9)) == [(2, 2), (3, 2), (5, 2)]


def test_a_stream_with_an_interval_keeps_taking_up_new_files(
    spark, awkward, awkward_dir, tmp_path
):
    rows = awkward["payments"]
    data_dir = write_exports(tmp_path / "in", {"payments": rows[:100]})
    job = start_daily_revenue_stream(
        spark, data_dir, str(tmp_path / "out"), pace=Pace(interval="200 milliseconds")
    )
    try:
        job.query.processAllAvailable()
        write_exports(tmp_path / "in", {"payments": rows[100:]}, part="later")
        deadline = time.monotonic() + 60
        while len(job.table.stored.loads()) < 2 and time.monotonic() < deadline:
            job.query.processAllAvailable()
        assert job.query.isActive
        assert_matches_sql(
            job.table.read(), streams_sql.STREAM_DAILY_REVENUE, awkward_dir
        )
    finally:
        job.query.stop()
