"""Test that daily listening aggregations per customer keep partition sizes bounded as the table grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ritornello.operators.listening import daily_listening, listening_trend


@pytest.mark.parametrize("per_day", [daily_listening, listening_trend])
def test_partition_sizes_stay_bounded_when_shuffle_partitions_is_too_low(
    spark, per_day
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    activity_df = session.range(1_100_000).selectExpr(
        "id div 20 AS customer_id",
        "date_from_unix_date(CAST(id % 20 AS int)) AS activity_date",
        "40 AS minutes",
    )
    partition_sizes = [
        size
        for _, size in per_day(activity_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_100_000 and max(partition_sizes) <= 500_000
