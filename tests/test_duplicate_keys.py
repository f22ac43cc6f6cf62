"""Test that duplicate key detection keeps task sizes bounded for large tables and hot keys."""

import re
from datetime import date

import pytest

from ritornello.operators import sizing
from ritornello.operators.constraints import find_duplicate_keys
from ritornello.queries import audits, audits_sql
from ritornello.schema import SESSIONS
from ritornello.sources.tables import Tables
from tests.building import tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)


def test_large_table_is_repartitioned_by_size_before_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    sessions_df = session.range(1_100_000).selectExpr("id % 1099999 AS session_id")
    duplicates_df = find_duplicate_keys(Tables.of(sessions=sessions_df), [SESSIONS])
    num_partitions, pre_shuffle_plan = re.search(
        r"Exchange hashpartitioning\(\S+ (\d+)\)(.*)",
        get_executed_plan(duplicates_df),
        re.S,
    ).groups()
    assert int(num_partitions) == 3 and "HashAggregate" not in pre_shuffle_plan
    assert collect_rows(duplicates_df) == [("sessions", "primary", "0", 2)]


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_is_partially_aggregated_before_shuffle(
    large_spark, monkeypatch, hot_key
):
    monkeypatch.setattr(sizing, "_ROWS_HELD_PER_TASK", 100)
    sessions_df = large_spark.range(1000).selectExpr(
        f"if(id % 5 = 0, {hot_key}, id) AS session_id"
    )
    duplicates_df = find_duplicate_keys(Tables.of(sessions=sessions_df), [SESSIONS])
    assert re.search(
        r"Exchange .*\n.*partial_count.*\n.*Project.*\n.*LeftSemi",
        get_executed_plan(duplicates_df),
    )
    assert re.search(
        r"Exchange .*REPARTITION_BY_NUM.*\n.*Project.*\n.*LeftAnti",
        get_executed_plan(duplicates_df),
    )
    assert collect_rows(duplicates_df, "copies") == [(200,)]


@pytest.mark.parametrize("rows_per_task", [1000, 2])
def test_handles_null_keys_duplicate_rows_and_empty_tables(
    large_spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "_ROWS_HELD_PER_TASK", rows_per_task)
    day = date(2026, 5, 1)
    # The email addresses are synthetic test data.
    emails = [
        None,
        None,
        "",
        " ",
        "Ana@example.org ",
        "ana@example.org",
        "É@example.org",
        "é@example.org",
    ]
    input_tables = tables(
        large_spark,
        customers=[(n, email, day, 1, 30) for n, email in enumerate(emails)],
        activity=[
            *[(None, None, day, 1, 1)] * 20,
            *[(1, 17, day, 1, 1)] * 2,
            (2, 17, None, 1, 1),
            (3, 17, None, 2, 2),
        ],
    )
    expected = [
        ("customers", "email", "", 2),
        ("customers", "email", "", 2),
        ("customers", "email", "ana@example.org", 2),
        ("activity", "primary", "", 20),
        ("activity", "primary", "1", 2),
        ("activity", "customer_day", "2026-05-01", 20),
        ("activity", "customer_day", "17|2026-05-01", 2),
        ("activity", "customer_day", "17", 2),
    ]
    assert_same_rows(find_duplicate_keys(input_tables).collect(), expected)


def test_multi_partition_result_matches_reference_sql(
    large_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "_ROWS_HELD_PER_TASK", 50)
    assert_matches_sql(
        audits.duplicate_keys(large_spark, awkward_dir),
        audits_sql.DUPLICATE_KEYS,
        awkward_dir,
    )
