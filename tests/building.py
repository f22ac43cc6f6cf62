"""Helpers for building small test tables as DataFrames and Parquet exports."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ritornello.schema import SPECS
from ritornello.sources.tables import Tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<int>": pa.list_(pa.int32()),
}


def create_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in SPECS[name].fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SPECS[name].ddl)


def tables(spark: SparkSession, **rows_by_table: Sequence[tuple]) -> Tables:
    """Build `Tables` from the given rows. Unspecified tables are empty."""
    return Tables(lambda name: create_df(spark, name, rows_by_table.get(name, [])))


def write_exports(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]], part: str = "0"
) -> str:
    """Add one file to each named table's export. Each file appears atomically, as a running stream requires."""
    for name, rows in rows_by_table.items():
        export_dir = data_dir / f"{name}.parquet"
        export_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(name, rows), export_dir / "_arriving")
        (export_dir / "_arriving").rename(export_dir / f"part-{part}.parquet")
    return str(data_dir)
