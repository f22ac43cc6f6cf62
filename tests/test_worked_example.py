"""Tests against hand-calculated results for seven customers, plus boundary cases for the business rules."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ritornello import RiskLabels, RiskRules, Segment
from ritornello.ml.features import build_churn_features
from ritornello.operators import (
    audits,
    billing,
    churn,
    lifetime_value,
    retention,
    risk,
    terms,
)
from ritornello.plans.risk_history import run_risk_report
from ritornello.sources.catalogs import seed_catalogs
from tests.building import create_df, tables
from tests.comparing import assert_same_rows, collect_rows

AS_OF = date(2026, 6, 18)


def day(date_str: str) -> date:
    return date.fromisoformat(date_str if len(date_str) == 10 else f"2026-{date_str}")


def customer(customer_id: int, market_id: int = 4, age: int = 30) -> tuple:
    # The email address is synthetic test data.
    return (
        customer_id,
        f"customer{customer_id}@mail.example",
        day("2025-01-01"),
        market_id,
        age,
    )


CUSTOMERS = [
    customer(*row)
    for row in [
        (1, 4, 22),
        (2, 4, 35),
        (3, 2, 41),
        (4, 5, 19),
        (5, 4, 58),
        (6, 1),
        (7, 4, 27),
    ]
]

SUBSCRIPTIONS = [
    (10, 1, 1, day("01-31"), day("03-31"), "cancelled"),
    (11, 1, 2, day("04-01"), None, "active"),
    (20, 2, 2, day("2025-12-01"), day("06-30"), "active"),
    (30, 3, 5, day("2025-12-15"), day("06-25"), "active"),
    (40, 4, 1, day("01-10"), day("03-10"), "cancelled"),
    (50, 5, 3, day("02-01"), day("04-01"), "cancelled"),
    (70, 7, 4, day("05-20"), None, "active"),
]

CHARGES = [
    (subscription_id, currency, Decimal(amount), day(date_str))
    for subscription_id, currency, amount, charge_dates in [
        (10, "PEN", "8.90", "01-31 02-28 03-31"),
        (11, "PEN", "16.90", "04-01 05-01 06-01"),
        (20, "PEN", "16.90", "2025-12-01 01-01 02-01 03-01 04-01 05-01 06-01"),
        (30, "EUR", "89.99", "2025-12-15"),
        (40, "COP", "6400.00", "01-10 02-10 03-10"),
        (50, "PEN", "24.90", "02-01 03-01 04-01"),
        (70, "PEN", "29.90", "05-20"),
    ]
    for date_str in charge_dates.split()
]

UNSUCCESSFUL_PAYMENT_STATUSES = {
    (20, day("06-01")): "failed",
    (40, day("02-10")): "failed",
    (50, day("04-01")): "refunded",
}

LISTENING_ACTIVITY = [
    (1, "06-10", 100),
    (1, "06-11", 20),
    (1, "06-18", 0),
    (2, "06-15", 10),
    (4, "02-14", 0),
    (4, "05-05", 45),
    (7, "06-17", 20),
    (7, "06-19", 40),
]


@pytest.fixture(scope="module")
def catalogs(spark):
    return {
        name: create_df(spark, name, collect_rows(df))
        for name, df in seed_catalogs(spark).items()
    }


@pytest.fixture(scope="module")
def t(spark, catalogs):
    payments = [
        (
            n,
            subscription_id,
            1,
            currency,
            amount,
            payment_date,
            UNSUCCESSFUL_PAYMENT_STATUSES.get(
                (subscription_id, payment_date), "succeeded"
            ),
        )
        for n, (subscription_id, currency, amount, payment_date) in enumerate(CHARGES)
    ]
    activity = [
        (n, customer_id, day(date_str), minutes, 0)
        for n, (customer_id, date_str, minutes) in enumerate(LISTENING_ACTIVITY)
    ]
    base_tables = tables(
        spark,
        customers=CUSTOMERS,
        subscriptions=SUBSCRIPTIONS,
        payments=payments,
        activity=activity,
    )
    return base_tables.replace(**catalogs)


def test_seed_catalogs_price_every_plan_in_every_market(t):
    audit = {
        (row.check_name, row.table_name): row
        for row in audits.integrity_audit(t, AS_OF).collect()
    }
    assert [
        audit["row_count", name].found
        for name in ("payment_methods", "markets", "service_plans")
    ] == [5, 6, 5]
    assert audit["price_rows", "plan_prices"][2:] == (30, 30, True)


def test_charges_recur_on_start_day_and_include_end_date(t):
    priced_df = billing.with_localized_prices(t)
    charges_df = billing.generate_monthly_charges(priced_df, AS_OF).unionByName(
        billing.generate_annual_charges(priced_df)
    )
    assert_same_rows(
        collect_rows(
            charges_df, "subscription_id", "currency", "gross_amount", "charge_date"
        ),
        CHARGES,
    )


def test_retention_matrix(t):
    assert collect_rows(retention.retention_matrix(t, AS_OF)) == [
        (
            "2025-12",
            "GLOBAL",
            "TODOS",
            2,
            "100.0%",
            "50.0%",
            "50.0%",
            "50.0%",
            "50.0%",
            "50.0%",
            "—",
        ),
        (
            "2026-01",
            "GLOBAL",
            "TODOS",
            2,
            "100.0%",
            "50.0%",
            "100.0%",
            "50.0%",
            "100.0%",
            "—",
            "—",
        ),
        ("2026-02", "GLOBAL", "TODOS", 1, "100.0%", "100.0%", "—", "—", "—", "—", "—"),
        ("2026-05", "GLOBAL", "TODOS", 1, "100.0%", "—", "—", "—", "—", "—", "—"),
    ]


def test_retention_filters_on_first_plan_and_respects_horizon(t):
    student_retention_df = retention.retention_matrix(
        t, AS_OF, Segment(market_id=4, plan_id=1), horizon=1
    )
    assert collect_rows(student_retention_df) == [
        ("2026-01", "Perú", "Premium Estudiante", 1, "100.0%", "100.0%")
    ]
    assert collect_rows(retention.cohort_sizes(t, AS_OF, Segment(plan_id=2))) == [
        ("2025-12", 1)
    ]


def test_unknown_market_falls_back_to_global_label(spark, t):
    unknown_market_tables = t.replace(
        customers=create_df(spark, "customers", [customer(1, market_id=99)])
    )
    assert collect_rows(
        retention.retention_matrix(unknown_market_tables, AS_OF, Segment(market_id=99)),
        "country",
    ) == [("GLOBAL",)]


def test_lifetime_value(t):
    assert collect_rows(lifetime_value.cohort_ltv(t)) == [
        ("2025-12", 2, Decimal("191.39"), Decimal("95.70")),
        ("2026-01", 2, Decimal("12877.40"), Decimal("6438.70")),
        ("2026-02", 1, Decimal("49.80"), Decimal("49.80")),
        ("2026-05", 1, Decimal("29.90"), Decimal("29.90")),
    ]
    assert collect_rows(lifetime_value.cohort_ltv(t, Segment(4, 1))) == [
        ("2026-01", 1, Decimal("77.40"), Decimal("77.40"))
    ]


def test_customer_churn_omits_month_when_next_month_has_no_new_subscriptions(t):
    expected = [
        ("2025-12", 1, 0, "0.00%"),
        ("2026-01", 2, 0, "0.00%"),
        ("2026-04", 4, 1, "25.00%"),
    ]
    assert collect_rows(churn.customer_churn(t)) == expected


def test_every_month_option_includes_march_churn(t):
    monthly_churn = collect_rows(churn.customer_churn(t, every_month=True))
    assert monthly_churn[2:4] == [
        ("2026-02", 5, 0, "0.00%"),
        ("2026-03", 5, 1, "20.00%"),
    ]


def test_mrr_amortizes_annual_plans_over_twelve_months(t):
    assert churn.mrr_churn(
        t, Segment(plan_id=5), annual_plans=[5]
    ).first().opening_mrr == Decimal("7.50")


def test_mrr_churn_is_zero_when_next_month_has_no_new_subscriptions(t):
    assert collect_rows(churn.mrr_churn(t)) == [
        ("2025-12", Decimal("16.90"), 0, "0.00%"),
        ("2026-01", Decimal("106.89"), 0, "0.00%"),
        ("2026-02", Decimal("6540.69"), 0, "0.00%"),
        ("2026-04", Decimal("148.69"), Decimal("24.90"), "16.75%"),
        ("2026-05", Decimal("123.79"), 0, "0.00%"),
    ]


def test_market_churn_uses_global_calendar(t):
    assert collect_rows(churn.customer_churn(t, Segment(market_id=2))) == [
        ("2026-01", 1, 0, "0.00%"),
        ("2026-04", 1, 0, "0.00%"),
    ]


def test_plan_switch_counts_as_churn_only_for_previous_plan(spark):
    subscription_rows = [
        (1, 1, 1, day("01-01"), day("01-31"), "cancelled"),
        (2, 1, 2, day("02-01"), None, "active"),
    ]
    t = tables(spark, customers=[customer(1)], subscriptions=subscription_rows)
    assert collect_rows(churn.customer_churn(t)) == [("2026-01", 1, 0, "0.00%")]
    assert collect_rows(churn.customer_churn(t, Segment(plan_id=1))) == [
        ("2026-01", 1, 1, "100.00%")
    ]
    assert collect_rows(churn.mrr_churn(t, Segment(plan_id=1))) == [
        ("2026-01", 0, 0, None)
    ]


def test_risk_report_is_sorted_by_urgency(t):
    report_df = run_risk_report(t, AS_OF, only_at_risk=False)
    assert collect_rows(
        report_df,
        "customer_id",
        "tenure_days",
        "avg_minutes",
        "failed_payments",
        "risk_score",
    ) == [
        (2, 199, 10, 1, 4),
        (3, 185, 0, 0, 1),
        (1, 78, 10, 0, 1),
        (7, 29, 30, 0, 0),
    ]
    all_flags_diagnosis = (
        "Baja actividad. Pagos fallidos. Suscripción por vencer. Antiguo e inactivo. "
    )
    assert collect_rows(report_df, "risk_tier", "diagnosis") == [
        ("Muy Alto - Contactar inmediatamente", all_flags_diagnosis),
        ("Medio - Monitorear", "Antiguo e inactivo. "),
        ("Medio - Monitorear", "Baja actividad. "),
        ("Bajo - Sin acción inmediata", "Cliente saludable."),
    ]


def test_risk_labels_and_min_score_are_configurable(t):
    report_df = risk.build_risk_report(
        t, AS_OF, labels=RiskLabels(tiers=("fine", "watch"))
    )
    summary_df = risk.risk_summary(report_df, min_score=1)
    assert collect_rows(summary_df) == [
        ("España", "watch", 1, 0, 0),
        ("Perú", "watch", 2, 10, 1),
    ]


def test_point_in_time_scores_ignore_future_activity(t):
    scores_df = risk.risk_scores(t, AS_OF, point_in_time=True).where("customer_id = 7")
    assert collect_rows(scores_df, "avg_minutes", "risk_score") == [(20.0, 1)]


def test_risk_flags_at_threshold_boundaries(spark, catalogs):
    def make_subscription(
        customer_id: int, tenure_days: int, days_to_expiry: int
    ) -> tuple:
        return (
            customer_id,
            customer_id,
            2,
            AS_OF - timedelta(tenure_days),
            AS_OF + timedelta(days_to_expiry),
            "active",
        )

    def make_failed_payment(subscription_id: int, days_ago: int) -> tuple:
        return (
            subscription_id,
            subscription_id,
            1,
            "PEN",
            Decimal(1),
            AS_OF - timedelta(days_ago),
            "failed",
        )

    t = tables(
        spark,
        customers=[customer(n) for n in (1, 2, 3, 4)],
        subscriptions=[
            make_subscription(1, 180, 0),
            make_subscription(2, 181, 15),
            make_subscription(3, 5, 16),
            make_subscription(4, 5, -1),
        ],
        payments=[make_failed_payment(1, 30), make_failed_payment(2, 31)],
    ).replace(**catalogs)
    flags = collect_rows(risk.risk_flags(t, AS_OF), "customer_id", *risk.RISK_FLAGS)
    assert_same_rows(flags, [(1, 0, 1, 1, 0), (2, 0, 0, 1, 1), (3, 0, 0, 0, 0)])


def test_risk_rules_reject_negative_thresholds():
    with pytest.raises(ValueError, match="activity_days"):
        RiskRules(activity_days=-1)


def test_model_features(t):
    columns = (
        "subscription_id",
        "tenure_days",
        "avg_minutes",
        "failed_payments",
        "churn",
    )
    assert sorted(collect_rows(build_churn_features(t, AS_OF), *columns)) == [
        (10, 59, 40.0, 0, 1),
        (11, 78, 40.0, 0, 0),
        (20, 211, 10.0, 1, 0),
        (30, 192, 0.0, 0, 0),
        (40, 59, 22.5, 1, 1),
        (50, 59, 0.0, 0, 1),
        (70, 29, 30.0, 0, 0),
    ]


def test_detects_activity_outside_subscription_periods(t):
    uncovered_rows = collect_rows(
        audits.uncovered_activity(t, AS_OF), "customer_id", "activity_date"
    )
    assert_same_rows(uncovered_rows, [(4, day("05-05")), (7, day("06-19"))])


def test_shared_boundary_date_is_covered_by_both_subscriptions_but_not_flagged_as_overlap(
    spark,
):
    rows = [
        (1, 1, 1, day("06-01"), day("06-17"), "cancelled"),
        (2, 1, 1, day("06-17"), None, "active"),
    ]
    subscriptions_df = create_df(spark, "subscriptions", rows)
    assert audits.find_overlapping_subscriptions(subscriptions_df).isEmpty()
    covered_rows = collect_rows(
        terms.explode_subscription_days(subscriptions_df, AS_OF, days=2),
        "subscription_id",
        "covered_date",
    )
    assert_same_rows(
        covered_rows, [(1, day("06-17")), (2, day("06-17")), (2, day("06-18"))]
    )


def test_subscription_id_breaks_start_date_ties(spark):
    same_start_df = create_df(
        spark,
        "subscriptions",
        [(n, 1, n, day("01-01"), None, "active") for n in (2, 1, 3)],
    )
    assert collect_rows(
        terms.get_first_subscription(same_start_df), "subscription_id"
    ) == [(1,)]
    assert collect_rows(
        terms.current_subscription(same_start_df, AS_OF), "subscription_id"
    ) == [(3,)]


def test_month_end_clamping_propagates_to_later_renewals(spark):
    schedule_df = terms.expand_renewals(
        create_df(spark, "agreements", [(1, 1, 1, day("01-31"), [1, 1, 2, 0, 5])])
    )
    assert collect_rows(schedule_df, "start_date", "end_date") == [
        (day("01-31"), day("02-28")),
        (day("03-01"), day("04-01")),
        (day("04-02"), day("06-02")),
    ]
    assert collect_rows(
        terms.with_subscription_status(schedule_df, day("06-01")), "end_date", "status"
    )[-1] == (None, "active")
    assert collect_rows(
        terms.with_subscription_status(schedule_df, day("06-02")), "status"
    )[-1] == ("cancelled",)


def test_renewal_lineage_resolves_root_of_long_chain(spark):
    chain_start, chain_length = date(2000, 1, 1), 4097
    chain_rows = [
        (
            chain_length - n,
            1,
            1,
            chain_start + timedelta(2 * n),
            chain_start + timedelta(2 * n + 1),
            "trial",
        )
        for n in range(chain_length)
    ]
    lineage_df = terms.renewal_lineage(create_df(spark, "subscriptions", chain_rows))
    lineage_rows = collect_rows(
        lineage_df, "subscription_id", "root_id", "chain_start", "renewal_no"
    )
    assert_same_rows(
        lineage_rows,
        [(chain_length - n, chain_length, chain_start, n) for n in range(chain_length)],
    )
