"""Test that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    expr,
    sort_array,
    spark_partition_id,
)

from ritornello import load_tables
from ritornello.operators.audits import integrity_audit
from ritornello.operators.graph import connected_components
from ritornello.operators.joins import (
    SALT_BUCKETS_COLUMN,
    HotKeys,
    prefilter_by_lookup,
    lookup_join,
    selective_join,
)
from ritornello.operators.ordering import MAX, MIN, SUM, Timelines, assign_ids
from ritornello.operators.sizing import broadcast_catalog
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.files import materialize
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 1, a third a null key, and the rest three rows per key."""
    key = expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id div 9 + 2 END")
    value = expr("nullif(pmod(hash(id), 7), 0) - 3")
    return materialize(
        spark.range(ROWS).select("id", key.alias("key"), value.alias("value"))
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 400).select(
        (col("id") / 2).cast("int").alias("key"), (col("id") % 4).alias("limit")
    )


def get_largest_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / df.count()
    )


@pytest.mark.parametrize("join", [lookup_join, selective_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_or_prefiltered_join_matches_standard_join(
    skewed, lookup, as_if_large, how, join
):
    below_limit = col("value") < col("limit")
    actual_df = join(skewed, lookup, ["key"], how, where=below_limit, spread_by=["id"])
    expected_df = skewed.join(
        lookup.toDF("other", "limit"), (col("key") == col("other")) & below_limit, how
    ).drop("other")
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_salted_join_reduces_partition_skew(skewed, lookup, as_if_large):
    assert get_largest_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
    assert (
        get_largest_partition_fraction(
            lookup_join(skewed, lookup, ["key"], "left", spread_by=["id"])
        )
        < 0.2
    )


def test_thousands_of_hot_keys_are_all_salted(spark, as_if_large):
    df = spark.range(60_000).withColumn("key", col("id") % 3000)
    hot_keys = HotKeys.sampled_from(df, ["key"])
    assert hot_keys.with_lanes(df).agg(F.min(SALT_BUCKETS_COLUMN)).first()[0] > 1
    assert HotKeys.sampled_from(df, ["key"]) is hot_keys


def test_audit_samples_each_table_at_most_once_and_never_samples_joins(
    spark, awkward_dir, as_if_large, monkeypatch
):
    sampled_dfs = []
    monkeypatch.setattr(HotKeys, "_sample", lambda df, *_: sampled_dfs.append(df))
    integrity_audit(load_tables(spark, awkward_dir), CUTOFF)
    files = [path for df in sampled_dfs for path in df.inputFiles()]
    assert (
        files
        and len(files) == len(set(files))
        and not any("Join" in get_executed_plan(df) for df in sampled_dfs)
    )


def test_broadcasts_only_tables_known_to_be_small(spark, skewed, lookup):
    large_df = spark.range(10**9).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup, ["key"], "left", spread_by=["id"])
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(skewed, large_df, ["key"], "left", spread_by=["id"])
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(broadcast_catalog(large_df), "key", "left")
    )


@pytest.mark.parametrize("fold", [SUM, MAX, MIN], ids=["sum", "max", "min"])
def test_skew_aware_running_aggregates_match_standard_window(skewed, as_if_large, fold):
    timelines = Timelines.of(skewed, ["key"], ["id"])
    actual_df = (
        timelines.with_earlier("before", fold, col("value"))
        .with_later("after", fold, col("before"))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumn(
        "before",
        fold.aggregate(col("value")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).withColumn(
        "after",
        fold.aggregate(col("before")).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert_same_rows(
        collect_rows(actual_df, *expected_df.columns), expected_df.collect()
    )
    assert (
        get_largest_partition_fraction(actual_df.where("key = 1 AND after IS NOT NULL"))
        < 0.5
    )


def test_assigned_ids_are_consecutive_in_sort_order(skewed, as_if_large):
    start_id = 2**40
    numbered_df = assign_ids(skewed, "n", [desc_nulls_last("key"), "id"], start_id)
    sorted_rows = sorted(
        collect_rows(skewed), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert_same_rows(
        numbered_df.collect(),
        [(*row, start_id + offset) for offset, row in enumerate(sorted_rows)],
    )


def test_assign_ids_handles_empty_input(skewed):
    assert assign_ids(skewed.limit(0), "n", ["id"]).isEmpty()


def test_connected_components_of_long_chain_star_and_small_cycles(spark, as_if_large):
    chain = Random(0).sample(range(1000, 1300), 300)
    star = list(range(2000, 2200))
    cycles = [[n, n + 1, n + 2] for n in range(0, 60, 3)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *((cycle[i], cycle[i - 1]) for cycle in cycles for i in range(3)),
        (5000, 5000),
    ]
    membership_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    components = (
        membership_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [*cycles, sorted(chain), star]
    assert all(component in nodes for component, nodes in components)


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a bigint, b bigint")
    ).isEmpty()


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_prefilter_keeps_each_match_once_with_few_false_positives(request, session):
    spark = request.getfixturevalue(session)
    lookup_df = materialize(spark.range(0, ROWS, 10).union(spark.range(0, ROWS, 20)))
    candidate_ids = [
        n
        for (n,) in prefilter_by_lookup(spark.range(ROWS), lookup_df, ["id"]).collect()
    ]
    assert (
        sorted(n for n in candidate_ids if n % 10 == 0) == list(range(0, ROWS, 10))
        and len(candidate_ids) < 0.15 * ROWS
    )
