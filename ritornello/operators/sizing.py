"""Size-based helpers for choosing broadcast joins and partition counts."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import StructType

_CATALOG_BYTES = 1 << 20
_SMALLEST_TASK_BYTES = 32 << 10
_SMALLEST_SPLIT_BYTES = 4 << 20
_ROWS_HELD_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate total input size from plan statistics, without running a job. Returns a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_catalog(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a catalog table, or data derived from catalogs, if its input is within the size limit."""
    return broadcast(rows) if estimate_input_bytes(rows) <= _CATALOG_BYTES else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input to parallelize an expensive step. Large inputs already have a file split per core."""
    input_bytes = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // _SMALLEST_TASK_BYTES)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and input_bytes < cores * _SMALLEST_SPLIT_BYTES
        else rows
    )


def fits_one_task(most_rows: int) -> bool:
    """Return whether `most_rows` is within the per-task row limit for an in-memory hash table or sort."""
    return most_rows <= _ROWS_HELD_PER_TASK


def bounded_partition_count(spark: SparkSession, most_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within the per-task row limit."""
    return max(
        math.ceil(most_rows / _ROWS_HELD_PER_TASK), get_shuffle_partitions(spark)
    )


def repartition_bounded(
    rows: DataFrame, keys: Sequence[str], most_rows: int
) -> DataFrame:
    """Repartition by key for steps that buffer a whole partition, scaling the partition count with the row count.

    Adaptive query execution only coalesces shuffle partitions, and does so by compressed size. For narrow rows, that
    greatly underestimates the memory needed by a hash table or sort.
    """
    if fits_one_task(most_rows):
        return rows.repartition(*keys)
    return rows.repartition(
        bounded_partition_count(rows.sparkSession, most_rows), *keys
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the plan. Unlike `createDataFrame`, it needs no Python on executors."""
    field_names = StructType.fromDDL(schema).fieldNames()
    rows_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows],
        separators=(",", ":"),
        default=str,
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )
