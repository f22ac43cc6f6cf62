"""Load input tables using their declared schemas."""

from collections.abc import Callable
from contextlib import suppress
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, localtimestamp

from ritornello.functions.dates import PERIOD
from ritornello.schema import NOW, RISK_HISTORY, SPECS, Field, TableSpec
from ritornello.sources.files import escape_glob, find_paths, read_parquet_column_names
from ritornello.sources.store import ValidatedTable, StoredTable


class SchemaError(ValueError):
    """Raised when the input is missing columns declared in the table schema."""


class Tables:
    """Input tables exposed as attributes. Each is loaded lazily, so only the tables a job reads need to exist."""

    payment_methods: DataFrame
    markets: DataFrame
    service_plans: DataFrame
    plan_prices: DataFrame
    customers: DataFrame
    subscriptions: DataFrame
    payments: DataFrame
    sessions: DataFrame
    activity: DataFrame
    activity_stage: DataFrame
    agreements: DataFrame
    intake_messages: DataFrame
    risk_history: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        """Create an instance from DataFrames keyed by table name."""
        return cls(dataframes.__getitem__)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self.by_period(name)
        )

    def by_period(self, name: str) -> DataFrame:
        """Return a table, keeping any `PERIOD` column so `filter_date_range` and `filter_by_dates` prune partitions."""
        return self._open_table(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self.by_period(name)
            self._opened[name] = df.drop(PERIOD) if PERIOD in df.columns else df
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(f"there is no table {name!r}")
        return self[name]


def load_tables(spark: SparkSession, *roots: str) -> Tables:
    """Lazily load each table from the first root directory that contains it.

    Within a root, the stored table `NAME` takes precedence over the export `NAME.parquet` (a file or a directory).
    """

    def open_table(name: str) -> DataFrame:
        spec = SPECS[name]
        for root in roots:
            if (stored := StoredTable(spark, f"{root}/{name}", spec.ddl)).exists():
                return (
                    stored.read()
                    if spec is RISK_HISTORY
                    else get_warehouse_table(spark, root, spec).by_period()
                )
            with suppress(FileNotFoundError):
                return read_export(spark, root, spec)
        raise FileNotFoundError(
            f"there is neither {name}.parquet nor a stored table {name} in {' or '.join(roots)}"
        )

    return Tables(open_table)


def get_warehouse_table(
    spark: SparkSession, root: str, spec: TableSpec, extra: str | None = None
) -> ValidatedTable:
    """Return the `ValidatedTable` for a base table under the warehouse root."""
    return ValidatedTable(spark, f"{root}/{spec.name}", spec, extra)


def read_export(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet export with its declared schema. Missing columns raise `SchemaError` instead of becoming null."""
    path = f"{root}/{spec.name}.parquet"
    if not find_paths(spark, root, f"{spec.name}.parquet"):
        raise FileNotFoundError(f"there is no export {path}")
    df = spark.read.schema(spec.ddl).parquet(escape_glob(path)).select(*spec.columns)
    footer_columns = read_parquet_column_names(df)
    if footer_columns is not None and not set(spec.columns) <= set(footer_columns):
        # A column missing from the footer may be a partition column or differ only in case.
        inferred_columns = {
            name.lower() for name in spark.read.parquet(escape_glob(path)).columns
        }
        if missing := [name for name in spec.columns if name not in inferred_columns]:
            raise SchemaError(
                f"{path} lacks columns of {spec.name}: {', '.join(missing)}"
            )
    return df


def default_value(field: Field, now: Column) -> Column:
    """Return the default value expression for a column omitted from the input."""
    return (now if field.default is NOW else lit(field.default)).cast(field.type)


def conform_to_schema(
    df: DataFrame, spec: TableSpec, now: Column | None = None
) -> DataFrame:
    """Cast a DataFrame to the table schema and fill missing columns with their defaults. Input nulls are preserved.

    `now` is the ingestion timestamp and defaults to the current UTC time.
    """
    if now is None:
        now = convert_timezone(None, lit("UTC"), localtimestamp())
    columns = set(df.columns)
    if missing := [
        f.name
        for f in spec.fields
        if f.name not in columns and f.required and f.default is None
    ]:
        raise SchemaError(
            f"the rows lack required columns of {spec.name}: {', '.join(missing)}"
        )
    return df.select(
        [
            (
                col(f.name).cast(f.type) if f.name in columns else default_value(f, now)
            ).alias(f.name)
            for f in spec.fields
        ]
    )
