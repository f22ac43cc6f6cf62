"""Constraint validation: count violations in stored tables and reject invalid rows during ingestion.

Incoming rows carry an `outcome` column initialized to `LOADED`. Each `reject` step updates only rows that are still
accepted, so a row keeps its first rejection reason.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ritornello.functions.numbers import coalesce_zero
from ritornello.operators.joins import HotKeys, lookup_join, mark_unmatched, union_all
from ritornello.operators.ordering import MAX, Timelines
from ritornello.operators.sizing import fits_one_task, repartition_bounded
from ritornello.schema import BASE_TABLES, Field, TableSpec
from ritornello.sources.store import LOADED
from ritornello.sources.tables import Tables

MALFORMED = "malformed"
MISSING = "missing"
INVALID = "invalid"
ORPHAN = "orphan"
DUPLICATE = "duplicate"

_NOT_NULL = "not_null"
_LENGTH = "length"
_CHECK = "check"


def count_constraint_violations(
    tables: Tables, specs: Sequence[TableSpec] = BASE_TABLES
) -> DataFrame:
    """Count the rows that violate each not-null, length and check constraint, scanning each table once."""

    def count_violations(spec: TableSpec) -> DataFrame:
        rule_counts = [
            struct(lit(name), lit(rule), count_if(violated))
            for name, rule, violated in _iter_field_rules(spec.fields)
        ]
        counts_df = tables[spec.name].agg(array(rule_counts).alias("rules"))
        return counts_df.select(
            lit(spec.name).alias("table_name"),
            inline("rules").alias("column_name", "rule", "violations"),
        )

    return union_all(map(count_violations, specs))


def find_duplicate_keys(
    tables: Tables, specs: Sequence[TableSpec] = BASE_TABLES
) -> DataFrame:
    """Return all duplicate primary and unique key values; composite keys are concatenated with `|`."""
    count_dfs = (
        tables[spec.name].agg(
            lit(spec.name).alias("table_name"), count("*").alias("rows")
        )
        for spec in specs
    )
    row_counts = dict(union_all(count_dfs).collect())

    def find_duplicates(
        spec: TableSpec, key_name: str, expressions: Sequence[str]
    ) -> DataFrame:
        key_cols = _build_key_columns(expressions)
        duplicates = _count_repeated_keys(
            tables[spec.name].withColumns(key_cols).select(*key_cols),
            row_counts[spec.name],
        )
        return duplicates.select(
            lit(spec.name).alias("table_name"),
            lit(key_name).alias("key_name"),
            concat_ws("|", *key_cols).alias("key_value"),
            col("count").alias("copies"),
        )

    return union_all(
        find_duplicates(spec, key_name, expressions)
        for spec in specs
        for key_name, expressions in {
            "primary": spec.primary_key,
            **spec.unique_keys,
        }.items()
    )


def count_foreign_key_violations(
    tables: Tables, specs: Sequence[TableSpec] = BASE_TABLES
) -> DataFrame:
    """Count the orphan rows and distinct missing parent keys for each foreign key."""

    def count_orphans(spec: TableSpec, key: Field) -> DataFrame:
        key_counts = (
            tables[spec.name].where(col(key.name).isNotNull()).groupBy(key.name).count()
        )
        return key_counts.join(tables[key.parent], key.name, "left_anti").agg(
            lit(spec.name).alias("table_name"),
            lit(key.name).alias("column_name"),
            lit(key.parent).alias("parent_table"),
            coalesce_zero(F.sum("count")).alias("orphan_rows"),
            count("*").alias("missing_keys"),
        )

    return union_all(
        count_orphans(spec, key) for spec in specs for key in spec.foreign_keys
    )


def is_accepted() -> Column:
    return col("outcome") == LOADED


def mark_accepted(rows: DataFrame) -> DataFrame:
    """Initialize `outcome` to `LOADED`, which rows keep unless a later step rejects them."""
    return rows.withColumn("outcome", lit(LOADED))


def reject(rows: DataFrame, reasons: Iterable[Column], outcome: str) -> DataFrame:
    """Set `outcome` on accepted rows that match any condition in `reasons`."""
    should_reject = is_accepted() & reduce(or_, reasons, lit(False))
    return rows.withColumn(
        "outcome", when(should_reject, outcome).otherwise(col("outcome"))
    )


def reject_missing(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Reject rows with a null in a required column."""
    return reject(
        rows,
        (
            violated
            for _, rule, violated in _iter_field_rules(fields)
            if rule == _NOT_NULL
        ),
        MISSING,
    )


def reject_invalid(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Reject rows that violate a length or check constraint."""
    return reject(
        rows,
        (
            violated
            for _, rule, violated in _iter_field_rules(fields)
            if rule != _NOT_NULL
        ),
        INVALID,
    )


def reject_orphans(
    rows: DataFrame, spec: TableSpec, parents: Tables, row_key: Sequence[str]
) -> DataFrame:
    """Reject rows whose foreign key has no match in `parents`. `row_key` uniquely identifies each row."""
    checked = rows
    for key in spec.foreign_keys:
        checked = mark_unmatched(
            checked,
            parents[key.parent],
            key.name,
            "_unknown",
            spread_by=row_key,
            keys_from=rows,
        )
        checked = reject(checked, [col("_unknown")], ORPHAN).drop("_unknown")
    return checked


def reject_taken(
    rows: DataFrame, spec: TableSpec, stored: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Reject rows whose unique key already exists in `stored`."""
    for expressions in spec.unique_keys.values():
        key_cols = _build_key_columns(expressions)
        existing_keys = (
            stored.withColumns(key_cols)
            .select(*key_cols)
            .distinct()
            .withColumn("_taken", lit(True))
        )
        flagged = lookup_join(
            rows.withColumns(key_cols),
            existing_keys,
            list(key_cols),
            "left",
            spread_by=row_key,
        )
        rows = reject(flagged, [col("_taken")], DUPLICATE).select(*rows.columns)
    return rows


def reject_repeats(
    rows: DataFrame, spec: TableSpec, rank: str, sample_from: DataFrame
) -> DataFrame:
    """Reject rows that duplicate a unique key of an earlier accepted row, ordered by the `rank` column."""
    for expressions in spec.unique_keys.values():
        key_cols = _build_key_columns(expressions)
        timelines = Timelines.of(
            rows.withColumns(key_cols),
            list(key_cols),
            [rank],
            sample_from.withColumns(key_cols),
        )
        flagged = timelines.with_earlier("_taken", MAX, is_accepted()).rows()
        rows = reject(flagged, [col("_taken")], DUPLICATE).select(*rows.columns)
    return rows


def _iter_field_rules(fields: Sequence[Field]) -> Iterator[tuple[str, str, Column]]:
    """Yield (column name, rule type, violation condition) for each field constraint."""
    for field in fields:
        if field.required:
            yield field.name, _NOT_NULL, isnull(field.name)
        if field.max_length is not None:
            yield field.name, _LENGTH, length(field.name) > field.max_length
        if field.check is not None:
            yield field.name, _CHECK, ~expr(field.check)


def _count_repeated_keys(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Return the duplicate keys with their `count`. `row_count` is the number of input rows.

    Keys are nearly all unique, so map-side aggregation holds a whole input split in memory and barely reduces it. In a
    large table, only hot keys are aggregated that way. The rest are sorted and counted in partitions of bounded size.
    """
    key_cols = keys_df.columns
    is_duplicate = col("count") > 1

    def count_with_group_by(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).count().where(is_duplicate)

    def count_with_window(df: DataFrame) -> DataFrame:
        key_count = count("*").over(Window.partitionBy(*key_cols))
        return (
            repartition_bounded(df, key_cols, row_count)
            .withColumn("count", key_count)
            .where(is_duplicate)
            .distinct()
        )

    if fits_one_task(row_count):
        return count_with_group_by(keys_df)
    if hot_keys := HotKeys.sampled_from(keys_df, key_cols):
        hot_rows, other_rows = hot_keys.split(keys_df)
        return union_all([count_with_group_by(hot_rows), count_with_window(other_rows)])
    return count_with_window(keys_df)


def _build_key_columns(expressions: Sequence[str]) -> dict[str, Column]:
    return {
        f"_key_{position}": expr(expression)
        for position, expression in enumerate(expressions)
    }
