"""File layouts that enable data skipping on large tables for common report filters.

Coarse partition columns allow partition pruning, sorting within partitions makes Parquet min/max statistics selective,
and Bloom filters speed up point lookups.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ritornello import schema
from ritornello.schema import TableSpec
from ritornello.sources.store import StoredTable


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column, derived so that source values never round-trip through a directory name."""

    name: str
    type: str
    expression: str


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, sort order and Bloom filter columns."""

    spec: TableSpec
    folders: tuple[PartitionColumn, ...]
    sort: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()


def build_standard_layouts(
    payment_grain: str = "year", activity_grain: str = "month"
) -> Mapping[str, TableLayout]:
    """Return the layouts of the five large tables. Each partition grain is `year`, `quarter`, `month` or `week`."""
    layouts = (
        TableLayout(
            schema.CUSTOMERS, (), ("market_id", "signup_date"), bloom_filters=("email",)
        ),
        TableLayout(
            schema.SUBSCRIPTIONS,
            (PartitionColumn("active", "boolean", f"status = '{schema.ACTIVE}'"),),
            ("start_date", "end_date"),
        ),
        TableLayout(
            schema.PAYMENTS,
            (
                PartitionColumn(
                    "failed", "boolean", f"payment_status = '{schema.FAILED}'"
                ),
                PartitionColumn(
                    "period", "date", f"trunc(payment_date, '{payment_grain}')"
                ),
            ),
            ("payment_date", "subscription_id"),
        ),
        TableLayout(
            schema.SESSIONS,
            (PartitionColumn("active", "boolean", "is_active"),),
            ("customer_id", "started_at"),
        ),
        TableLayout(
            schema.ACTIVITY,
            (
                PartitionColumn(
                    "period", "date", f"trunc(activity_date, '{activity_grain}')"
                ),
            ),
            ("customer_id", "activity_date"),
        ),
    )
    return {layout.spec.name: layout for layout in layouts}


def get_layout_table(
    spark: SparkSession, root: str, layout: TableLayout
) -> StoredTable:
    """Return the read-optimized copy of a table, with its declared columns followed by the partition columns."""
    return StoredTable(
        spark,
        f"{root}/{layout.spec.name}_for_lookups",
        ", ".join(
            [
                layout.spec.ddl,
                *(f"{column.name} {column.type}" for column in layout.folders),
            ]
        ),
        partition_by=[column.name for column in layout.folders],
        options={
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in layout.bloom_filters
        },
    )


def write_with_layout(df: DataFrame, root: str, layout: TableLayout) -> None:
    """Replace the read-optimized copy. The ID is the last range key, to spread skewed keys across many files."""
    sort_columns = [
        *(column.name for column in layout.folders),
        *layout.sort,
        layout.spec.id_column,
    ]
    keyed_df = df.select(
        "*", *(expr(column.expression).alias(column.name) for column in layout.folders)
    )
    sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    get_layout_table(df.sparkSession, root, layout).replace(sorted_df)
