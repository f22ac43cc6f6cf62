"""Test that reconciliation avoids shuffling charges and bounds task size regardless of table size or key skew."""

import re
from datetime import date
from decimal import Decimal

import pytest

from ritornello.operators import sizing
from ritornello.operators.billing import reconcile_billing
from ritornello.queries.defaults import CUTOFF
from ritornello.sources.tables import Tables, load_tables
from tests.building import write_exports
from tests.comparing import assert_same_rows, get_executed_plan

APRIL, MAY = date(2026, 4, 3), date(2026, 5, 3)


def term(
    subscription_id: int | None, start_date: date | None = MAY, plan_id: int = 1
) -> tuple:
    return subscription_id, 1, plan_id, start_date, None, "active"


def payment(
    subscription_id: int | None,
    amount: int | None,
    day: date | None = MAY,
    currency="AUR",
) -> tuple:
    return (
        1,
        subscription_id,
        1,
        currency,
        None if amount is None else Decimal(amount),
        day,
        "succeeded",
    )


def load_billing_tables(
    spark, data_dir, subscriptions: list[tuple], payments: list[tuple]
) -> Tables:
    # The customer record is synthetic.
    static_tables = {
        "markets": [(1, "Aurelia", "AU", "AUR")],
        "plan_prices": [(1, 1, Decimal(10)), (2, 1, None), (3, 1, Decimal(0))],
        "customers": [(1, "ana@example.org", APRIL, 1, 30)],
    }
    return load_tables(
        spark,
        write_exports(
            data_dir,
            {**static_tables, "subscriptions": subscriptions, "payments": payments},
        ),
    )


@pytest.mark.parametrize("hot_payments", [0, 40])
def test_no_shuffle_after_charges_are_generated(
    large_spark, tmp_path, monkeypatch, hot_payments
):
    monkeypatch.setattr(sizing, "_ROWS_HELD_PER_TASK", 20)
    payments = [payment(n, 10) for n in range(100 - hot_payments)] + [
        payment(500, 1)
    ] * hot_payments
    plan = get_executed_plan(
        reconcile_billing(
            load_billing_tables(large_spark, tmp_path, [term(1, APRIL)], payments),
            CUTOFF,
        )
    )
    assert "Exchange" not in plan[: plan.index("Generate explode")]
    assert set(
        re.findall(r"Exchange hashpartitioning\(subscription_id\S+ (\d+)\)", plan)
    ) == {"20"}
    preaggregation_match = re.search(
        r"Exchange hashpartitioning\(subscription_id\S+ month.*\n.*partial_sum", plan
    )
    assert bool(preaggregation_match) == bool(hot_payments)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_handles_null_keys_null_amounts_and_duplicate_ids(request, tmp_path, session):
    subscriptions = [
        term(1, APRIL),
        term(2),
        term(2),
        term(None),
        term(3, None),
        term(4),
        term(5, plan_id=2),
        term(6),
    ]
    subscriptions += [term(7, plan_id=3)]
    payments = [
        *[payment(1, 1), payment(1, None), payment(None, 2), payment(9, None)] * 20,
        payment(1, 10, APRIL, currency=None),
        payment(2, 10),
        payment(3, 10),
        payment(4, None),
        payment(5, 10),
        payment(6, 10, day=None),
        payment(7, 10),
    ]
    tables = load_billing_tables(
        request.getfixturevalue(session), tmp_path, subscriptions, payments
    )
    expected = [
        (1, "2026-04", 10, 1, 10, "currency"),
        (1, "2026-05", 10, 20, 20, "overpaid"),
        (2, "2026-05", 20, 1, 10, "underpaid"),
        (3, "2026-05", 0, 1, 10, "unexpected"),
        (4, "2026-05", 10, 0, 0, "unpaid"),
        (5, "2026-05", 0, 1, 10, "unexpected"),
        (6, "2026-05", 10, 0, 0, "unpaid"),
        (7, "2026-05", 0, 1, 10, "overpaid"),
        (9, "2026-05", 0, 0, 0, "unpaid"),
        (None, "2026-05", 10, 20, 40, "overpaid"),
    ]
    assert_same_rows(reconcile_billing(tables, CUTOFF).collect(), expected)


@pytest.mark.parametrize(
    ("subscriptions", "payments", "expected"),
    [
        ([], [], []),
        ([term(1)], [], [(1, "2026-05", 10, 0, 0, "unpaid")]),
        ([], [payment(1, 1)] * 20, [(1, "2026-05", 0, 20, 20, "unexpected")]),
        ([term(1)], [payment(1, 1)] * 20, [(1, "2026-05", 10, 20, 20, "overpaid")]),
    ],
    ids=["nothing", "no payments", "no terms", "only hot payments"],
)
def test_handles_empty_join_inputs(
    large_spark, tmp_path, subscriptions, payments, expected
):
    tables = load_billing_tables(large_spark, tmp_path, subscriptions, payments)
    assert_same_rows(reconcile_billing(tables, CUTOFF).collect(), expected)
