"""Check that every query with an exact SQL equivalent returns the same schema and rows as its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ritornello.cli import COMMANDS
from tests.comparing import assert_matches_sql, get_executed_plan, get_reference_sql

COMMANDS_WITH_SQL = [
    name for name, query in COMMANDS.items() if get_reference_sql(query)
]

UNSCALABLE_PLAN_PATTERNS = {
    "pairs all rows with all rows": r"CartesianProduct|NestedLoopJoin",
    "hands rows to Python": r"EvalPython|InPandas|InArrow",
    "has a window without a key": r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)",
}


def by_urgency(row) -> tuple:
    return -row.risk_score, row.avg_minutes, row.customer_id


EXPECTED_SORT_ORDERS = {
    "at_risk_customers": by_urgency,
    "risk_report_saved": by_urgency,
    "warehouse_daily_risk": by_urgency,
    "device_share": lambda row: -row.sessions,
    "geo_pricing_report": lambda row: (row.plan_id, row.market_id),
    "risk_history_read": lambda row: -row.report_id,
}


def assert_plan_is_scalable(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert [
        violation
        for violation, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ] == []


def compare(query, spark, data_dir: str) -> None:
    result = query(spark, data_dir)
    assert_plan_is_scalable(result)
    assert_matches_sql(result, get_reference_sql(query), data_dir)
    if key_fn := EXPECTED_SORT_ORDERS.get(query.__name__):
        sort_keys = [key_fn(row) for row in result.collect()]
        assert sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def guarded_writes():
    """Check the plan of every Parquet write, since jobs and streams do their work there and return only stored output."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_plan_is_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, sample_dir, awkward_dir, guarded_writes):
    """Yield futures for the selected comparisons, run concurrently since one on small tables leaves most cores idle."""
    inputs = {"sample": (spark, sample_dir), "awkward": (large_spark, awkward_dir)}
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, COMMANDS[case["name"]], *inputs[case["tables"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
