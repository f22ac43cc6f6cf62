"""Row selection, ID assignment and running aggregates that avoid processing a whole table or hot key in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ritornello.operators.joins import HotKeys, union_all
from ritornello.operators.sizing import get_shuffle_partitions
from ritornello.sources.files import materialize

_SLICE, _POSITION = "_slice", "_position"

# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_row_per_key(df, keys, order_by, F.min)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order. See `first_row_per_key`."""
    return _pick_row_per_key(df, keys, order_by, F.max)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*order_by, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Assign consecutive IDs beginning at `start`. The sort key must be unique for the IDs to be deterministic.

    Rows are numbered within sorted range partitions (no more than the shuffle partition count), then offset by the
    row counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = _materialize_range_partitions(
        sorted_df.withColumn(
            _POSITION, monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    ids = lit(list(offsets))[col(_SLICE)] + col(_POSITION)
    return sliced_df.withColumn(id_column, ids).drop(_SLICE, _POSITION)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function paired with a function that merges two partial results. Both ignore nulls."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


@dataclass(frozen=True)
class Timelines:
    """Skew-tolerant running aggregates over rows that are uniquely ordered within each key.

    Non-skewed keys use a regular window. Hot keys are split into range partitions (slices) that are windowed
    separately, and each row's result is merged with the aggregate of the preceding slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    sliced: DataFrame | None = None
    unplaced_slices: int = 0
    """Number of slices still to be repartitioned, one per task. The first aggregate does this; later ones reuse it."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> "Timelines":
        """Detect hot keys by sampling and split their rows into slices.

        `sample_from` is an optional DataFrame with the same keys as `df` that is cheaper to sample.
        """
        hot_keys = HotKeys.sampled_from(
            df if sample_from is None else sample_from, keys
        )
        if hot_keys is None:
            return cls(keys, order_by, df)
        skewed_df, non_skewed_df = hot_keys.split(df)
        num_slices = min(hot_keys.total_lanes, get_shuffle_partitions(df.sparkSession))
        return replace(
            cls.in_slices(skewed_df, keys, order_by, num_slices), ordinary=non_skewed_df
        )

    @classmethod
    def in_slices(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int | None = None,
    ) -> "Timelines":
        """Range-partition all rows, for keys known to be low-cardinality or hot.

        The input is evaluated twice, once to sample the range boundaries.
        """
        num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
        return cls(
            keys,
            order_by,
            None,
            _materialize_range_partitions(
                df.repartitionByRange(num_slices, *keys, *order_by)
            ),
            num_slices,
        )

    def with_earlier(
        self, output_col: str, agg: MergeableAggregate, value: Column
    ) -> "Timelines":
        """Add a running aggregate of `value` over the key's preceding rows; null for its first row."""
        return self._with_running(output_col, agg, value, asc)

    def with_later(
        self, output_col: str, agg: MergeableAggregate, value: Column
    ) -> "Timelines":
        """Add a running aggregate of `value` over the key's following rows; null for its last row."""
        return self._with_running(output_col, agg, value, desc)

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with a zero-based row number within each key."""
        counted_df = self.with_earlier(output_col, SUM, lit(1)).rows()
        return counted_df.withColumn(output_col, coalesce(output_col, lit(0)))

    def rows(self) -> DataFrame:
        return union_all(
            df.drop(_SLICE) for df in (self.ordinary, self.sliced) if df is not None
        )

    def _with_running(
        self,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> "Timelines":
        def aggregate_preceding(
            values: Column, keys: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
            return agg.aggregate(values).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        non_skewed_df = self.ordinary and self.ordinary.withColumn(
            output_col, aggregate_preceding(value, self.keys, self.order)
        )
        if self.sliced is None:
            return replace(self, ordinary=non_skewed_df)

        partition_cols = [*self.keys, _SLICE]
        slice_totals = self.sliced.groupBy(*partition_cols).agg(
            agg.aggregate(value).alias("_total")
        )
        preceding_totals = slice_totals.select(
            struct(*partition_cols).alias("_part"),
            aggregate_preceding(col("_total"), self.keys, [_SLICE]).alias("_carried"),
        ).where(col("_carried").isNotNull())
        partitioned_df = (
            self.sliced.repartitionById(self.unplaced_slices, _SLICE)
            if self.unplaced_slices
            else self.sliced
        )
        sliced_df = (
            partitioned_df.withColumn(
                output_col, aggregate_preceding(value, partition_cols, self.order)
            )
            # At most one key spans each slice boundary, so at most one row per slice is broadcast.
            # Comparing structs makes the join null-safe.
            .join(
                broadcast(preceding_totals),
                struct(*partition_cols) == col("_part"),
                "left",
            )
            .withColumn(output_col, agg.combine(col("_carried"), col(output_col)))
            .drop("_part", "_carried")
        )
        return replace(
            self, ordinary=non_skewed_df, sliced=sliced_df, unplaced_slices=0
        )


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Materialize a range-partitioned DataFrame with each row's partition ID as its slice number.

    Spark picks range boundaries by sampling. Materializing keeps them stable across later stages and retries.
    """
    return materialize(df.withColumn(_SLICE, spark_partition_id()))
