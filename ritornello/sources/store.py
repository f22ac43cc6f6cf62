"""Tables stored as append-only Parquet directories.

Each write creates a *load* in its own numbered directory, and each full load starts a new *base*::

    payments/_loads/base=00000001/load=00000001-full/
    payments/_loads/base=00000001/load=00000002-add/
    payments/_loads/base=00000003/load=00000003-full/
    payments/_loads/base=00000003/load=00000004-add-batch-17/

A load is committed once Spark writes its `_SUCCESS` marker, so a job that fails mid-write leaves the table unchanged.
The latest committed base is the current snapshot, and reading it does not list files in older bases. Parquet readers
skip `_loads`, so reading the table directory directly fails instead of returning superseded and rejected rows. Files
are never renamed or deleted, so a job can safely write to a table it also reads. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from ritornello.functions.dates import PERIOD, to_period
from ritornello.schema import TableSpec
from ritornello.sources.files import escape_glob, find_paths, touch

LOADED = "loaded"
"""The `outcome` value for rows that passed validation."""

UPSERTS_BEFORE_COMPACTION = 30

_UPSERT = "upsert"
_LABEL = r"[\w.-]+"
_LOAD_FOLDER = re.compile(
    rf"load=(?P<number>\d+)-(?P<kind>full|add)(?:-(?P<label>{_LABEL}))?"
)


@dataclass(frozen=True)
class Load:
    """Metadata for a single write to a stored table."""

    path: str
    number: int
    full: bool
    label: str | None

    @classmethod
    def at(cls, path: str) -> "Load":
        match = _LOAD_FOLDER.fullmatch(path.rpartition("/")[2])
        if match is None:
            raise ValueError(f"{path} is not named like a load")
        return cls(path, int(match["number"]), match["kind"] == "full", match["label"])


class StoredTable:
    """A table that supports atomic appends and overwrites.

    If `schema` (a DDL string) is provided, reading before the first load returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.options = options or {}
        self._root = f"{path}/_loads"

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first, including superseded ones."""
        return [load for base in self._bases() for load in self._finished(base)]

    def live_loads(self) -> list[Load]:
        """Return the loads in the current snapshot."""
        return next(filter(None, map(self._finished, reversed(self._bases()))), [])

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned load directories. They can be deleted once no running job reads them."""
        live_loads = self.live_loads()
        all_loads = (load for base in self._bases() for load in self._begun(base))
        return [
            load.path
            for load in all_loads
            if live_loads
            and load.number < live_loads[-1].number
            and load not in live_loads
        ]

    def exists(self) -> bool:
        return bool(self.live_loads())

    def has(self, label: str) -> bool:
        """Return whether a load with this label was committed, so that a restarted job can skip it."""
        return any(load.label == label for load in self.loads())

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads, defaulting to the current snapshot."""
        return self.read_with_load(self.live_loads() if loads is None else loads).drop(
            "load"
        )

    def read_labelled(self, label: str) -> DataFrame:
        """Read all rows written under this label, including superseded ones."""
        return self.read([load for load in self.loads() if load.label == label])

    def read_with_load(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads with the `load` partition column, which sorts from oldest to newest."""
        if not loads:
            return self._empty()
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return (
            reader.option("basePath", self._root)
            .parquet(*(escape_glob(load.path) for load in loads))
            .drop("base")
        )

    def next_id(self, column: str) -> int:
        """Return the column's maximum ID plus one, or 1 if there are no IDs.

        Loads are immutable, so each is scanned only once and its maximum ID is cached in a marker file name.
        """
        live_loads = self.live_loads()
        marker = f"/_highest-{column}-"
        paths = (
            find_paths(
                self.spark, _get_load_parent_dir(live_loads[0]), f"load=*{marker}*"
            )
            if live_loads
            else []
        )
        max_ids = dict(path.rsplit(marker, 1) for path in paths)
        for load in live_loads:
            if load.path not in max_ids:
                max_id = self.read([load]).agg(F.max(column).cast("string")).first()[0]
                max_ids[load.path] = max_id or ""
                touch(self.spark, load.path + marker + max_ids[load.path])
        return (
            max(
                (int(max_ids[load.path]) for load in live_loads if max_ids[load.path]),
                default=0,
            )
            + 1
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(rows, "add", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(rows, "full", label)

    def _bases(self) -> list[str]:
        return find_paths(self.spark, self._root, "base=*")

    def _begun(self, base: str) -> list[Load]:
        return [Load.at(path) for path in find_paths(self.spark, base, "load=*")]

    def _finished(self, base: str) -> list[Load]:
        return [
            Load.at(marker.removesuffix("/_SUCCESS"))
            for marker in find_paths(self.spark, base, "load=*/_SUCCESS")
        ]

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} holds no such load")
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.schema)
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if label is not None and not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"the label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        live_base = [_get_load_parent_dir(load) for load in self.live_loads()[:1]]
        used_numbers = (
            load.number
            for base in {*live_base, *self._bases()[-1:]}
            for load in self._begun(base)
        )
        load_number = max(used_numbers, default=0) + 1
        base = (
            live_base[0]
            if live_base and kind == "add"
            else f"{self._root}/base={load_number:08d}"
        )
        load_dir = f"{base}/load={load_number:08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        writer = rows.write.options(**self.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(load_dir)


class ValidatedTable:
    """A stored table that holds both accepted and rejected rows, partitioned by `outcome`.

    A single job writes both, so the table and its quarantine stay consistent. If `spec.dated_by` is set, accepted rows
    are also partitioned by month and sorted by date. Loads may store columns beyond the declared schema, such as the
    source message; `extra` (a DDL string) specifies which of those to read back.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, extra: str | None = None
    ) -> None:
        self.spec = spec
        partition_columns = {"outcome": "string"} | (
            {PERIOD: "int"} if spec.dated_by else {}
        )
        stored_schema = ", ".join(
            filter(None, [spec.ddl, extra, *map(" ".join, partition_columns.items())])
        )
        self.stored = StoredTable(
            spark, path, stored_schema, partition_by=list(partition_columns)
        )

    def records(self) -> DataFrame:
        """Return accepted and rejected rows, including `outcome` and the extra columns."""
        return self._current().drop(PERIOD)

    def read(self) -> DataFrame:
        """Return accepted rows with only the declared columns."""
        return self.by_period().drop(PERIOD)

    def by_period(self) -> DataFrame:
        """Like `read`, but keep any `PERIOD` column so `filter_date_range` and `filter_by_dates` prune partitions."""
        accepted_df = self._current().where(col("outcome") == LOADED)
        return accepted_df.select(*self.spec.columns, *self.stored.partition_by).drop(
            "outcome"
        )

    def quarantine(self) -> DataFrame:
        return self.records().where(col("outcome") != LOADED)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from `rows` without validation, if it does not already exist."""
        if not self.stored.exists():
            self.replace(rows.withColumn("outcome", lit(LOADED)))

    def append(self, records: DataFrame) -> None:
        self.stored.append(self._arranged(records))

    def replace(self, records: DataFrame) -> None:
        self.stored.replace(self._arranged(records))

    def upsert(self, records: DataFrame) -> None:
        """Upsert accepted records by ID and append rejected records to the quarantine.

        Uses merge-on-read: only these records are written, and readers filter out superseded rows until compaction.
        """
        self.stored.append(self._arranged(records), _UPSERT)
        if (
            sum(load.label == _UPSERT for load in self.stored.live_loads())
            >= UPSERTS_BEFORE_COMPACTION
        ):
            self.replace(self.records())

    def _current(self) -> DataFrame:
        live_loads = self.stored.live_loads()
        key = col(self.spec.id_column)
        is_accepted = col("outcome") == LOADED
        df = self.stored.read_with_load(live_loads)
        if upsert_loads := [load for load in live_loads if load.label == _UPSERT]:
            upserts_df = self.stored.read_with_load(upsert_loads).where(is_accepted)
            latest_df = upserts_df.groupBy(key.alias("_id")).agg(
                F.max("load").alias("_newest")
            )
            df = df.join(
                latest_df,
                [key == col("_id"), is_accepted, col("load") < col("_newest")],
                "left_anti",
            )
        return df.drop("load")

    def _arranged(self, records: DataFrame) -> DataFrame:
        if self.spec.dated_by is None:
            return records
        with_period_df = records.withColumn(
            PERIOD, when(col("outcome") == LOADED, to_period(self.spec.dated_by))
        )
        return with_period_df.sortWithinPartitions(
            *self.stored.partition_by, self.spec.dated_by
        )


def _get_load_parent_dir(load: Load) -> str:
    return load.path.rpartition("/")[0]
