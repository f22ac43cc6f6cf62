"""Test that approximate queries match exact results within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from ritornello.queries import cohorts, cohorts_sql, usage
from ritornello.queries.defaults import CUTOFF
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["awkward", "largest sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def assert_count_is_close(estimate: int, distinct_values: set) -> None:
    assert abs(estimate - len(distinct_values)) <= (
        max(2, 0.05 * len(distinct_values)) if distinct_values else 0
    )


def assert_quantiles_are_close(row, percentiles: list[int], values: list) -> None:
    estimates = [row[f"p{percentile}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        assert estimate in values
        assert 100 * sum(value < estimate for value in values) <= (
            percentile + 1
        ) * len(values)
        assert 100 * sum(value <= estimate for value in values) >= (
            percentile - 1
        ) * len(values)


def test_rolling_listeners(spark, data_dir):
    sql = "SELECT activity_date, list(customer_id) FROM activity WHERE minutes > 0 GROUP BY ALL"
    listeners_by_date = dict(fetch_sql_rows(sql, data_dir))
    rows = usage.approx_rolling_listeners(spark, data_dir).collect()
    assert sorted(row.report_date for row in rows) == [
        CUTOFF - timedelta(n) for n in reversed(range(180))
    ]
    for row in rows:
        for days in (1, 7, 30):
            window_listeners = set().union(
                *(
                    listeners_by_date.get(row.report_date - timedelta(n), ())
                    for n in range(days)
                )
            )
            assert_count_is_close(row[f"listeners_{days}d"], window_listeners)


def test_active_customers(spark, data_dir):
    sql = f"SELECT customer_id, market_id, month FROM ({cohorts_sql.ACTIVE_MONTHS}) NATURAL JOIN customers"
    active_customers = defaultdict(set)
    for customer_id, market_id, year_month in fetch_sql_rows(sql, data_dir):
        year, month = year_month.split("-")
        for period in (year_month, f"{year}-Q{(int(month) + 2) // 3}", year):
            active_customers[period, market_id].add(customer_id)
            active_customers[period, None].add(customer_id)
    rows = usage.approx_active_customers(spark, data_dir).collect()
    assert len(rows) == len(active_customers)
    for period, market_id, estimate in rows:
        assert_count_is_close(estimate, active_customers.pop((period, market_id)))


def test_listening_quantiles(spark, data_dir):
    sql = """SELECT market_id, strftime(activity_date, '%Y-%m'), list(minutes)
                   FROM activity JOIN customers USING (customer_id) GROUP BY ALL"""
    groups = {
        (market_id, month): minutes
        for market_id, month, minutes in fetch_sql_rows(sql, data_dir)
    }
    rows = usage.approx_listening_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        minutes = groups.pop((row.market_id, row.month))
        assert (row.row_count, row.low_rows) == (
            len(minutes),
            sum(value < 30 for value in minutes),
        )
        assert_quantiles_are_close(row, [10, 25, 50, 90, 99], minutes)


def test_lifetime_value_quantiles(spark, data_dir):
    sql = f"""SELECT market_id, first_plan_id, list(revenue)
                    FROM ({cohorts_sql.CUSTOMER_LIFETIME_VALUE}) GROUP BY ALL"""
    groups = {
        (market_id, plan_id): values
        for market_id, plan_id, values in fetch_sql_rows(sql, data_dir)
    }
    rows = cohorts.approx_ltv_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups.pop((row.market_id, row.plan_id))
        assert row.customers == len(values)
        assert_quantiles_are_close(row, [25, 50, 75, 95], values)
