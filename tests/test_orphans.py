"""Test that foreign key checks avoid shuffling child rows when the parent tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from ritornello.operators.constraints import mark_accepted, reject_orphans
from ritornello.schema import SESSIONS
from ritornello.sources.files import materialize
from ritornello.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10k"])
def test_rows_with_valid_foreign_keys_are_not_shuffled(spark, broadcast_bytes):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    parent_ids = materialize(spark_session.range(10_000).where("id % 100 != 7"))
    parents = Tables.of(
        customers=parent_ids.toDF("customer_id"),
        subscriptions=parent_ids.toDF("subscription_id"),
    )
    sessions = spark_session.range(20_000, numPartitions=1).selectExpr(
        "id AS session_id",
        "pmod(xxhash64(id), 10000) AS customer_id",
        "pmod(xxhash64(-id), 10000) AS subscription_id",
    )
    actual = reject_orphans(
        mark_accepted(materialize(sessions)), SESSIONS, parents, ["session_id"]
    ).collect()
    expected = [
        (*row, "orphan" if 7 in (row[1] % 100, row[2] % 100) else "loaded")
        for row in collect_rows(sessions)
    ]
    assert_same_rows(actual, expected)
    # A shuffle on either foreign key would break up the runs of consecutive session IDs.
    assert sum(
        b.session_id == a.session_id + 1 for a, b in zip(actual, actual[1:])
    ) > 0.8 * len(actual)


def test_null_and_duplicate_key_outcomes_are_independent_of_parent_size(
    spark, large_spark
):
    def collect_outcomes(spark_session) -> list[tuple]:
        parent_ids = materialize(
            spark_session.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
        )
        parents = Tables.of(
            customers=parent_ids.toDF("customer_id"),
            subscriptions=parent_ids.toDF("subscription_id"),
        )
        sessions = spark_session.createDataFrame(
            [(1, 1, 1), (1, 1, 1), (2, None, None), (3, 3, 1), (4, None, 3), (5, 2, 1)],
            "session_id bigint, customer_id bigint, subscription_id bigint",
        )
        return collect_rows(
            reject_orphans(mark_accepted(sessions), SESSIONS, parents, ["session_id"]),
            "session_id",
            "outcome",
        )

    large_parent_outcomes = collect_outcomes(large_spark)
    assert_same_rows(large_parent_outcomes, collect_outcomes(spark))
    assert set(large_parent_outcomes) == {
        (1, "loaded"),
        (2, "loaded"),
        (3, "orphan"),
        (4, "orphan"),
        (5, "loaded"),
    }
