from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from ritornello import load_tables, schema
from ritornello.queries.loads import stored_table
from ritornello.sources.files import materialize, get_shared_dir
from ritornello.sources.store import StoredTable
from ritornello.sources.tables import (
    SchemaError,
    conform_to_schema,
    get_warehouse_table,
)
from tests.building import create_arrow_table, create_df, write_exports
from tests.comparing import collect_rows

MARKETS = [(1, "Aurelia", "AU", "AUR"), (2, "Borduña", "BO", "BOR")]


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "odd [name] {1}" / "numbers"), "id bigint")


def test_read_returns_latest_full_load_and_subsequent_appends(spark, table):
    assert not table.exists() and ids(table) == []
    table.append(spark.range(2), label="first")
    table.append(spark.range(2, 3))
    assert ids(table) == [0, 1, 2]
    table.replace(table.read().where("id > 0"))
    table.append(spark.range(7, 8))
    assert ids(table) == [1, 2, 7]
    assert table.has("first") and table.read_labelled("first").count() == 2
    assert [Path(path).name for path in table.obsolete_folders()] == [
        "load=00000001-add-first",
        "load=00000002-add",
    ]


def test_ignores_load_without_commit_marker(spark, table):
    table.append(spark.range(2))
    uncommitted_dir = (
        Path(table.path) / "_loads" / "base=00000002" / "load=00000002-full-retry"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [99]}), uncommitted_dir / "part-0.parquet")
    assert ids(table) == [0, 1] and not table.has("retry")
    table.append(spark.range(2, 3), label="retry")
    assert ids(table) == [0, 1, 2]


def test_next_id_scans_each_load_only_once(spark, table, monkeypatch):
    assert table.next_id("id") == 1
    table.append(spark.range(-9, -4))
    table.append(spark.range(0))
    assert table.next_id("id") == -4
    table.append(spark.range(2**40, 2**40 + 3000))
    assert table.next_id("id") == 2**40 + 3000 and len(ids(table)) == 3005
    monkeypatch.delattr(StoredTable, "read")
    assert table.next_id("id") == 2**40 + 3000


def test_direct_parquet_read_of_stored_table_fails(spark, tmp_path):
    get_warehouse_table(spark, str(tmp_path), schema.MARKETS).start_from(
        create_df(spark, "markets", MARKETS)
    )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{tmp_path}/markets")
    assert (
        sorted(collect_rows(stored_table(spark, str(tmp_path), name="markets")))
        == MARKETS
    )


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), label="x/../../load=1-add")


def test_reads_exports_with_declared_schema(spark, tmp_path):
    export = {
        "extra": [0],
        "is_active": [True],
        "method_name": ["Card"],
        "method_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(export), tmp_path / "payment_methods.parquet")
    methods_df = load_tables(spark, str(tmp_path)).payment_methods
    assert methods_df.dtypes == [
        ("method_id", "bigint"),
        ("method_name", "string"),
        ("is_active", "boolean"),
    ]
    assert collect_rows(methods_df) == [(1, "Card", True)]


def test_reads_partitioned_export(spark, tmp_path):
    create_df(spark, "markets", MARKETS).write.partitionBy("market_id").parquet(
        f"{tmp_path}/markets.parquet"
    )
    assert sorted(collect_rows(load_tables(spark, str(tmp_path)).markets)) == MARKETS


def test_stored_table_takes_precedence_over_export(spark, tmp_path):
    root = write_exports(tmp_path, {"markets": MARKETS[:1]})
    get_warehouse_table(spark, root, schema.MARKETS).start_from(
        create_df(spark, "markets", MARKETS)
    )
    assert sorted(collect_rows(load_tables(spark, root).markets)) == MARKETS


def test_raises_on_missing_column_or_table(spark, tmp_path):
    pq.write_table(
        create_arrow_table("markets", []).drop_columns("currency"),
        tmp_path / "markets.parquet",
    )
    tables = load_tables(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="currency"):
        tables["markets"]
    with pytest.raises(FileNotFoundError, match="payments"):
        tables["payments"]


def test_conform_fills_missing_columns_and_preserves_nulls(spark):
    input_df = spark.createDataFrame(
        [("1", 2, 3, None, "x")],
        "session_id string, customer_id int, subscription_id int, is_active boolean, y string",
    )
    sessions_df = conform_to_schema(
        input_df, schema.SESSIONS, now=lit("2026-06-18 10:00:00")
    )
    assert sessions_df.dtypes == [
        (field.name, field.type) for field in schema.SESSIONS.fields
    ]
    assert collect_rows(sessions_df) == [
        (1, 2, 3, datetime(2026, 6, 18, 10), None, None, None, None)
    ]
    assert (
        conform_to_schema(input_df.drop("is_active"), schema.SESSIONS)
        .where("is_active AND started_at IS NOT NULL")
        .count()
        == 1
    )


def test_conform_raises_on_missing_required_columns_without_defaults(spark):
    with pytest.raises(SchemaError, match="activity_id, customer_id$"):
        conform_to_schema(
            spark.range(1).select(lit(date(2026, 1, 1)).alias("activity_date")),
            schema.ACTIVITY,
        )


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
    cluster_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(cluster_spark) == "hdfs:///shared"
