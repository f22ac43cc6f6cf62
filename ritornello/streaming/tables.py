"""Sink tables for micro-batches. They can be opened and read whether or not their stream is running."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when, xxhash64
from pyspark.sql.types import StructType

from ritornello.operators.joins import selective_join, union_all
from ritornello.operators.payments import owners
from ritornello.sources.files import materialize
from ritornello.sources.store import Load, StoredTable

LOADS_BEFORE_COMPACTION = 100


class RunningTable:
    """A merge-on-read table with one row per key that appends one load per micro-batch, exactly once.

    A key may appear in several loads. `merge` combines its rows into one, and must be commutative and associative.
    The cost of a write therefore depends only on the batch size, and `read` merges the loads since the last compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.stored = StoredTable(spark, path, schema, partition_by)
        self._merge = merge

    def add(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch with one row per key. Return False without writing if Spark is replaying the batch."""
        live_loads = self.stored.live_loads()
        if any(load.label == _label(batch_id) for load in live_loads):
            return False
        # Compact before appending so that the latest batch, the only one that can be replayed, stays a separate load.
        if len(live_loads) >= LOADS_BEFORE_COMPACTION:
            self.compact()
        self.stored.append(rows, _label(batch_id))
        return True

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows of the latest batch, or all rows if the table has since been rewritten."""
        return self.stored.read(
            [
                load
                for load in self.stored.live_loads()
                if load.label == _label(batch_id)
            ]
        )

    def read(self) -> DataFrame:
        live_loads = self.stored.live_loads()
        return (
            self._merge(self.stored.read(live_loads))
            if len(live_loads) > 1
            else self.stored.read(live_loads)
        )

    def compact(self) -> None:
        """Merge all loads so that the underlying files hold one row per key."""
        if len(self.stored.live_loads()) > 1:
            self.rewrite(self.stored.read())

    def rewrite(self, df: DataFrame) -> None:
        """Merge `df` and overwrite the table with it, keeping the last label so that batch is not added twice."""
        live_loads = self.stored.live_loads()
        self.stored.replace(
            self._merge(df), live_loads[-1].label if live_loads else None
        )


class AppendOnlyLog(RunningTable):
    """A table of immutable rows, for streams whose batches need only the recent ones.

    Compaction moves the latest batches into a single load in `settled`, sorted by `time` so readers can skip old files.
    The compacted loads are themselves rewritten as one only when they also reach `LOADS_BEFORE_COMPACTION`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        def sort_by_time(rows: DataFrame) -> DataFrame:
            return rows.orderBy(*partition_by, time, xxhash64(*rows.columns))

        super().__init__(spark, path, schema, sort_by_time, partition_by)
        self.settled = StoredTable(spark, f"{path}/settled", schema, partition_by)

    def read(self) -> DataFrame:
        return self.settled.read().unionByName(self.stored.read(self._unsettled()))

    def added_before(self, batch_id: int) -> DataFrame:
        """Return all rows except those of the latest batch."""
        earlier_loads = [
            load for load in self._unsettled() if load.label != _label(batch_id)
        ]
        return self.settled.read().unionByName(self.stored.read(earlier_loads))

    def compact(self) -> None:
        if uncompacted_loads := self._unsettled():
            if len(self.settled.live_loads()) < LOADS_BEFORE_COMPACTION:
                self.settled.append(
                    self._merge(self.stored.read(uncompacted_loads)),
                    str(uncompacted_loads[-1].number),
                )
            else:
                self.settled.replace(
                    self._merge(self.read()), str(uncompacted_loads[-1].number)
                )
        self.stored.replace(self.stored.read([]))

    def _unsettled(self) -> list[Load]:
        """Return the loads that have not been compacted yet.

        Each compacted load is labelled with the last load it includes, so a crash mid-compaction causes no duplicates.
        """
        high_water_mark = max(
            (int(load.label) for load in self.settled.live_loads()), default=0
        )
        return [
            load for load in self.stored.live_loads() if load.number > high_water_mark
        ]


class CustomerTotals(RunningTable):
    """Per-customer aggregates whose input includes payment rows, which have only a `subscription_id`.

    Rows with an unknown subscription are stored under that ID and excluded from `read` until `adopt` resolves their
    customer. `totals` maps each non-key column to its aggregate function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        totals: Mapping[str, Callable],
    ) -> None:
        group_keys = [
            name
            for name in (*StructType.fromDDL(schema).fieldNames(), "subscription_id")
            if name not in totals
        ]

        def aggregate_totals(df: DataFrame) -> DataFrame:
            return df.groupBy(*group_keys).agg(
                *(agg_func(name).alias(name) for name, agg_func in totals.items())
            )

        super().__init__(
            spark, path, f"{schema}, subscription_id bigint", aggregate_totals
        )

    def credit(
        self, batch_id: int, batch_df: DataFrame, subscriptions: DataFrame
    ) -> None:
        """Add a batch to the totals. Each row must have either a `customer_id` or a `subscription_id`."""
        aligned_df = union_all([self.stored.read([]), batch_df])
        self.add(
            batch_id,
            self._merge(
                _resolve_customer_ids(
                    materialize(self._merge(aligned_df)), subscriptions
                )
            ),
        )

    def adopt(self, subscriptions: DataFrame) -> None:
        """Backfill `customer_id` for unresolved rows whose subscription has since arrived."""
        stored_df = self.stored.read()
        if (
            not stored_df.where(isnull("customer_id"))
            .join(subscriptions, "subscription_id", "left_semi")
            .isEmpty()
        ):
            self.rewrite(_resolve_customer_ids(stored_df, subscriptions))

    def read(self) -> DataFrame:
        return super().read().where(isnotnull("customer_id")).drop("subscription_id")

    def read_for(self, customers: DataFrame) -> DataFrame:
        """Merge and return only the totals for `customers`, a materialized DataFrame of distinct `customer_id`s."""
        matched_df = selective_join(
            self.stored.read(),
            customers,
            ["customer_id"],
            "left_semi",
            spread_by=["customer_id"],
        )
        return self._merge(matched_df).drop("subscription_id")


def _label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _resolve_customer_ids(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Replace each known `subscription_id` in the materialized `df` with its `customer_id`.

    Only the subscriptions referenced by `df` are shuffled.
    """
    join_key = "subscription_id"
    is_unresolved = isnull("customer_id")
    unresolved_df = df.where(is_unresolved).drop("customer_id")
    owners_df = selective_join(
        owners(subscriptions),
        unresolved_df.select(join_key),
        [join_key],
        "left_semi",
        spread_by=[join_key],
    )
    joined_df = unresolved_df.join(owners_df, join_key, "left").withColumn(
        join_key, when(is_unresolved, col(join_key))
    )
    return union_all([df.where(~is_unresolved), joined_df])
