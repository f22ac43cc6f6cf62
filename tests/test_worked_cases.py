"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, expr, lit

from ritornello.operators.churn import forecast_plan_mix
from ritornello.queries import billing, churn, cohorts, risk, terms, usage
from ritornello.queries.defaults import CUTOFF
from tests.building import write_exports
from tests.comparing import assert_same_rows, collect_rows


def day(month: int, day_of_month: int = 1) -> date:
    return date(2026, month, day_of_month)


def customers(*ids: int) -> list[tuple]:
    return [(n, f"user{n}@mail.example", day(1), 1, 30) for n in ids]


def term(
    subscription_id: int,
    customer_id: int,
    start_date: date,
    end_date: date | None = None,
    plan: int = 1,
) -> tuple:
    return (
        subscription_id,
        customer_id,
        plan,
        start_date,
        end_date,
        "cancelled" if end_date else "active",
    )


def payment(
    payment_id: int,
    subscription_id: int,
    amount: str,
    payment_date: date,
    status: str = "succeeded",
    currency: str = "AUR",
) -> tuple:
    return (
        payment_id,
        subscription_id,
        1,
        currency,
        Decimal(amount),
        payment_date,
        status,
    )


def test_mrr_movements_account_for_month_over_month_change(spark, tmp_path):
    january = [term(n, n, day(1), day(1, 31)) for n in (1, 2, 3)]
    february = [term(4, 1, day(2)), term(5, 2, day(2)), term(6, 4, day(2))]
    payments = [
        payment(n, n, amount, day(2))
        for n, amount in enumerate(["10", "20", "5", "13", "18", "7"], 1)
    ]
    tables = {
        "customers": customers(1, 2, 3, 4),
        "subscriptions": january + february,
        "payments": payments,
    }
    assert collect_rows(
        churn.mrr_movements(spark, write_exports(tmp_path, tables))
    ) == [(1, "2026-01", 35, 7, 3, 2, 5, 38)]


def test_plan_mix_applies_transition_rates_and_treats_states_without_transitions_as_absorbing(
    spark, tmp_path
):
    may = [
        term(1, 1, day(5)),
        term(2, 2, day(5)),
        term(3, 3, day(5), day(5, 31)),
        term(4, 4, day(5), day(5, 31)),
    ]
    data_dir = write_exports(
        tmp_path, {"subscriptions": [*may, term(5, 4, day(6), plan=2)]}
    )
    expected_by_state = {
        "1": (2.0, 1.0, 0.5),
        "2": (1.0, 1.5, 1.75),
        "lapsed": (1.0, 1.5, 1.75),
    }
    assert_same_rows(
        churn.plan_mix_forecast(spark, data_dir).where("months_ahead < 3").collect(),
        [
            (months_ahead, state, count)
            for state, counts in expected_by_state.items()
            for months_ahead, count in enumerate(counts)
        ],
    )


def test_plan_mix_scales_to_thousands_of_plans(spark):
    # Each customer has a unique plan in May and switches to the next customer's plan in June.
    subscriptions = spark.range(10_000).select(
        col("id").alias("subscription_id"),
        expr("id div 2").alias("customer_id"),
        expr("(id + 1) div 2 % 5000").alias("plan_id"),
        expr("add_months(DATE '2026-05-01', int(id % 2))").alias("start_date"),
        lit(None).cast("date").alias("end_date"),
    )
    forecast = forecast_plan_mix(subscriptions, CUTOFF, horizon=2)
    assert collect_rows(forecast.groupBy("expected_customers").count()) == [
        (1.0, 15_000)
    ]


def test_survival_curve_treats_active_subscribers_as_censored(spark, tmp_path):
    ended = [
        term(1, 1, day(1), day(1, 10)),
        term(2, 2, day(1), day(1, 10)),
        term(3, 2, day(1, 11), day(1, 30)),
    ]
    active = [term(4, 3, day(6, 9)), term(5, 4, day(5, 10))]
    curve = terms.subscriber_survival(
        spark, write_exports(tmp_path, {"subscriptions": ended + active})
    )
    assert_same_rows(
        curve.collect(),
        [(1, 10, 4, 1, 1, 0.75), (1, 30, 2, 1, 0, 0.375), (1, 40, 1, 0, 1, 0.375)],
    )


def test_ltv_curve_averages_cumulative_revenue_over_payers_and_non_payers(
    spark, tmp_path
):
    included = [
        payment(1, 1, "1", day(2)),
        payment(2, 2, "9", day(3)),
        payment(3, 1, "10", day(5, 31)),
    ]
    excluded = [payment(4, 1, "99", day(4), "failed"), payment(5, 1, "99", day(6))]
    subscriptions = [term(n, n, day(3, n)) for n in (1, 2, 3)]
    tables = {
        "customers": customers(1, 2, 3),
        "subscriptions": subscriptions,
        "payments": included + excluded,
    }
    expected = [
        (0, 3, 10, 10, Decimal("3.33")),
        (1, 3, 0, 10, Decimal("3.33")),
        (2, 3, 10, 20, Decimal("6.67")),
    ]
    curve = cohorts.ltv_curve(spark, write_exports(tmp_path, tables))
    assert sorted(collect_rows(curve)) == [(1, "2026-03", *row) for row in expected]


def test_reconciliation_classifies_each_discrepancy_type(spark, tmp_path):
    payments = [
        payment(1, 1, "10", day(1)),
        payment(2, 1, "4", day(3)),
        payment(3, 1, "10", day(4), currency="aur"),
    ]
    tables = {
        "markets": [(1, "Aurelia", "AU", "AUR")],
        "plan_prices": [(1, 1, Decimal(10))],
        "customers": customers(1),
        "subscriptions": [term(1, 1, day(1, 31))],
        "payments": [
            *payments,
            payment(4, 1, "10", day(5)),
            payment(5, 1, "10", day(5)),
            payment(6, 9, "3", day(5)),
        ],
    }
    assert sorted(
        collect_rows(
            billing.billing_reconciliation(spark, write_exports(tmp_path, tables))
        )
    ) == [
        (1, "2026-02", 10, 0, 0, "unpaid"),
        (1, "2026-03", 10, 1, 4, "underpaid"),
        (1, "2026-04", 10, 1, 10, "currency"),
        (1, "2026-05", 10, 2, 20, "overpaid"),
        (9, "2026-05", 0, 1, 3, "unexpected"),
    ]


def test_successful_payment_recovers_all_preceding_consecutive_failures(
    spark, tmp_path
):
    statuses = {1: "failed", 3: "failed", 4: "refunded", 6: "succeeded", 9: "failed"}
    data_dir = write_exports(
        tmp_path,
        {"payments": [payment(n, 1, "5", day(1, n), statuses[n]) for n in statuses]},
    )
    recovery = billing.failed_payment_recovery(spark, data_dir).drop(
        "subscription_id", "payment_date"
    )
    assert sorted(collect_rows(recovery)) == [
        (1, 1, 6, 5),
        (3, 2, 6, 3),
        (9, 1, None, None),
    ]


def test_double_charges_flags_only_later_successful_duplicates(spark, tmp_path):
    non_duplicates = [
        payment(1, 1, "5", day(1), "failed"),
        payment(2, 1, "5", day(1), currency="aur"),
    ]
    data_dir = write_exports(
        tmp_path,
        {
            "payments": [
                *non_duplicates,
                *(payment(n, 1, "5", day(1)) for n in (7, 3, 9)),
            ]
        },
    )
    duplicates = billing.double_charges(spark, data_dir)
    assert sorted(
        collect_rows(duplicates, "payment_id", "original_payment_id", "copies")
    ) == [(7, 3, 3), (9, 3, 3)]


def test_overlapping_sessions_are_merged_and_split_at_midnight(spark, tmp_path):
    intervals = [
        ("01T23:00", "01T23:40"),
        ("01T23:30", "02T00:10:59"),
        ("01T12:00", "01T11:00"),
    ]
    sessions = [
        (
            n,
            1,
            1,
            *(datetime.fromisoformat(f"2026-06-{time}") for time in interval),
            None,
            None,
            False,
        )
        for n, interval in enumerate(intervals)
    ]
    data_dir = write_exports(
        tmp_path,
        {
            "sessions": sessions,
            "activity": [(1, 1, day(6), 20, 0), (2, 1, day(6), 5, 0)],
        },
    )
    daily_minutes = sorted(collect_rows(usage.session_daily_minutes(spark, data_dir)))
    assert daily_minutes == [(1, day(6), 2, 60, 25), (1, day(6, 2), 1, 10, None)]


def test_geo_pricing_attributes_payments_to_every_market_sharing_a_currency(
    spark, tmp_path
):
    tables = {
        "markets": [
            (1, "Aurelia", "AU", "AUR"),
            (2, "Borduña", "BO", "BOR"),
            (3, "Celestria", "CE", "AUR"),
        ],
        "service_plans": [(1, "Solo", 0, 1)],
        "plan_prices": [
            (1, 3, Decimal(10)),
            (1, 2, Decimal(20)),
            (1, 1, Decimal("8.95")),
            (7, 1, Decimal(1)),
        ],
        "subscriptions": [term(1, 1, day(1))],
        "payments": [
            payment(1, 1, "9", day(1)),
            payment(2, 1, "2", day(2), "failed"),
            payment(3, 8, "50", day(2)),
        ],
    }
    report = billing.geo_pricing_report(spark, write_exports(tmp_path, tables))
    assert collect_rows(
        report, "market_id", "royalty", "margin", "payments", "gross_revenue"
    ) == [
        (1, Decimal("6.27"), Decimal("2.69"), 2, 11),
        (2, 14, 6, 0, None),
        (3, 7, 3, 2, 11),
    ]


def test_risk_changes_and_episodes_use_latest_run_per_cutoff(spark, tmp_path):
    on_time_runs = [
        (1, 1, {1: 1, 2: 3, 3: 1}),
        (8, 8, {6: 4}),
        (15, 15, {1: 2, 2: 1, 3: 1, 4: 0}),
    ]
    runs = [*on_time_runs, (8, 20, {1: 1, 2: 2, 4: 1, 5: 2})]
    score_rows = [
        (
            datetime(2026, 6, run_day),
            day(6, cutoff_day),
            customer_id,
            *[None] * 9,
            score,
            None,
            None,
        )
        for cutoff_day, run_day, scores in runs
        for customer_id, score in scores.items()
    ]
    history = [(report_id, *row) for report_id, row in enumerate(score_rows)]
    data_dir = write_exports(
        tmp_path, {"risk_history": history, "subscriptions": [term(1, 4, day(1))]}
    )
    changes = dict(
        collect_rows(
            risk.risk_history_changes(spark, data_dir), "customer_id", "change"
        )
    )
    assert changes == {1: "worse", 2: "better", 3: "new", 4: "recovered", 5: "left"}
    assert sorted(
        collect_rows(risk.risk_episodes(spark, data_dir).drop("last_as_of"))
    ) == [
        (1, day(6, 1), 3, 2, "open"),
        (2, day(6, 1), 3, 3, "open"),
        (3, day(6, 1), 1, 1, "lapsed"),
        (3, day(6, 15), 1, 1, "open"),
        (4, day(6, 8), 1, 1, "stayed"),
        (5, day(6, 8), 1, 2, "lapsed"),
    ]


def test_empty_risk_history_returns_no_runs_changes_or_episodes(spark, tmp_path):
    data_dir = write_exports(
        tmp_path, {"risk_history": [], "subscriptions": [term(1, 1, day(1))]}
    )
    for query in (
        risk.risk_history_read,
        risk.risk_history_changes,
        risk.risk_episodes,
    ):
        assert query(spark, data_dir).isEmpty()
