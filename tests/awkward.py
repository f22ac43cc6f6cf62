"""Generate small random tables with a high rate of edge cases.

One customer and one subscription account for a third of the rows, dates cluster around month ends and report
boundaries, IDs are sparse and exceed 32 bits, and rows are duplicated under new IDs. All data is synthetic, including
the emails, the IP addresses and the deliberately corrupted messages.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from ritornello.schema import SPECS

_BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "2024-02-29 2025-01-31 2025-06-01 2025-08-31 2025-12-20 2026-01-01 2026-01-31 2026-03-01 2026-03-18 "
        "2026-04-18 2026-05-01 2026-05-11 2026-05-18 2026-06-01 2026-06-11 2026-06-18 2026-07-03"
    ).split()
]
_AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.05",
        "8.95",
        "8.95",
        "8.95",
        "-8.95",
        "16.90",
        "99999999.99",
    )
]
_STATUSES = (
    ["active"] * 4
    + ["cancelled"] * 3
    + ["trial", "Active", "active ", "", "suspended by hand"]
)
_DEVICES = [
    None,
    "",
    "Phone",
    "phone",
    "Phone ",
    "Café",
    "Café",
    "🎧" * 100,
    "x" * 101,
]
_INVALID_VALUES = [
    None,
    "soon",
    "",
    "2026-02-30",
    "2026-6-1",
    "2026-06-20T25:00:00",
    2**70,
    -1,
    [1],
    {"a": 1},
    True,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(Random):
    def tables(self) -> dict[str, list[tuple]]:
        self.customer_ids, self.subscription_ids = self.ids(60), self.ids(240)
        rows_by_table = {
            "payment_methods": [
                (1, "Card", True),
                (2, "Card", True),
                (3, "Cheque", False),
                (4, "m" * 31, True),
            ],
            "markets": [
                (2, "Aurelia", "AU", "AUR"),
                (4, "Borduña", "BO", "BOR"),
                (5, "Celestria", "CE", "AUR"),
                (6, "Celestria", "CE", "CEL"),
                (7, "Dunmark", "DUN", "DUNK"),
            ],
            "service_plans": [
                (1, "Campus", 30, 1),
                (2, "Solo", 0, 2),
                (4, "Hogar", 0, 7),
                (5, "Plan ANUAL", 0, 2),
                (6, "Manual", 0, 1),
            ],
            "plan_prices": [
                (plan_id, market_id, self.choice(_AMOUNTS))
                for plan_id in range(1, 7)
                for market_id in (2, 4, 5, 9)
                if self.random() < 0.8
            ],
            "customers": self.rows(self.customer_ids, self.customer),
            "subscriptions": self.subscriptions(),
            "payments": self.rows(self.ids(900), self.payment),
            "sessions": self.rows(self.ids(700), self.session),
            "activity": self.rows(self.ids(1200), self.listening),
            "activity_stage": [
                row[1:] for row in self.rows(self.ids(500), self.staged)
            ],
            "agreements": self.rows(self.ids(60), self.agreement),
        }
        messages = [(message_id, *self.message()) for message_id in self.ids(500)]
        rows_by_table["intake_messages"] = (
            messages + self.choices(messages, k=40) + messages[:1] * 200
        )
        return {
            **rows_by_table,
            "risk_history": self.rows(self.ids(1200), self.saved_score),
        }

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-2, 2 * count), *range(2**40, 2**40 + count)], count)

    def rows(self, ids: list[int], row_factory) -> list[tuple]:
        """Generate one row per ID. About 10% duplicate the values of an earlier row."""
        rows = []
        for row_id in ids:
            rows.append(
                (
                    row_id,
                    *(
                        self.choice(rows)[1:]
                        if rows and self.random() < 0.1
                        else row_factory()
                    ),
                )
            )
        return rows

    def skewed(self, ids: list[int]) -> int:
        """Sample an ID with skew: the first ID about a third of the time, and occasionally an unknown one."""
        random_value = self.random()
        return (
            ids[0]
            if random_value < 1 / 3
            else self.randint(9000, 9003) if random_value > 0.95 else self.choice(ids)
        )

    def day(self) -> date:
        if self.random() < 0.6:
            return self.choice(_BOUNDARY_DATES) + timedelta(self.randint(-1, 1))
        return date(2026, 7, 10) - timedelta(self.randint(0, 300))

    def moment(self) -> datetime:
        """Generate a timestamp around midnight, sometimes within New York's daylight saving gap."""
        midnight = self.choice(
            [datetime(2026, 3, 8), datetime(2026, 5, 1), datetime(2026, 6, 18)]
        )
        return midnight + timedelta(
            minutes=30 * self.randint(-6, 8), seconds=self.choice([0, 0, 0, 20, 59.5])
        )

    def customer(self) -> tuple:
        name = self.choice(
            [
                "ana",
                "ANA",
                "ñu",
                "Ñu",
                "l" * 250,
                *(f"user{self.randint(0, 999)}" for _ in range(15)),
            ]
        )
        email = f"{name}@mail.example{self.choice(['', '', ' '])}"
        return (
            email,
            self.day(),
            self.choice([2, 4, 4, 4, 5, 5, 6, 9]),
            self.choice([12, 13, 20, 30, 40, 99, 100]),
        )

    def term(self) -> tuple:
        start = self.day()
        end = self.choice(
            [
                None,
                None,
                self.day(),
                start,
                start + timedelta(self.choice([-3, 1, 30, 90, 400])),
            ]
        )
        return (
            self.skewed(self.customer_ids),
            self.choice([1, 2, 2, 2, 3, 4, 5, 6]),
            start,
            end,
            self.choice(_STATUSES),
        )

    def subscriptions(self) -> list[tuple]:
        rows = self.rows(self.subscription_ids, self.term)
        for index in range(len(rows) // 2, len(rows)):
            _, customer_id, plan_id, _, end, status = self.choice(
                rows[index - 5 : index]
            )
            if end is not None and self.random() < 0.8:
                start = end + timedelta(self.choice([0, 1, 1, 1, 2]))
                rows[index] = (
                    rows[index][0],
                    customer_id,
                    plan_id,
                    start,
                    start + timedelta(20),
                    status,
                )
        return rows

    def payment(self) -> tuple:
        status = self.choice(
            ["succeeded"] * 5 + ["failed"] * 3 + ["refunded", "FAILED", "pending"]
        )
        currency = self.choice(["AUR", "AUR", "BOR", "BOR", "bor", "BOR$"])
        subscription_id = self.skewed(self.subscription_ids)
        return (
            subscription_id,
            self.choice([0, 1, 1, 1, 2, 3]),
            currency,
            self.choice(_AMOUNTS),
            self.day(),
            status,
        )

    def session(self) -> tuple:
        start = self.moment()
        customer_id = self.skewed(self.customer_ids)
        end = self.choice(
            [
                None,
                start,
                *(start + timedelta(minutes=m) for m in (-5, 0.5, 30, 60, 90, 3000)),
            ]
        )
        home_ip = f"192.0.2.{customer_id % 97 + self.randint(0, 1)}"
        ip_address = self.choice(
            [None, "", "198.51.100.1", "a" * 46, home_ip, home_ip, home_ip, home_ip]
        )
        subscription_id = self.skewed(self.subscription_ids[:40])
        return (
            customer_id,
            subscription_id,
            start,
            end,
            ip_address,
            self.choice(_DEVICES),
            self.random() < 0.3,
        )

    def listening(self) -> tuple:
        minutes = self.choice([-1, 0, 0, 1, 14, 15, 29, 30, 31, 45, 90])
        return (
            self.skewed(self.customer_ids),
            self.day(),
            minutes,
            self.choice([-1, 0, 3, 3, 3, 3]),
        )

    def staged(self) -> tuple:
        values = (
            self.skewed(self.customer_ids),
            self.day(),
            self.choice([-1, 0, 2, 3, 50, 32767, 32768, -(2**31)]),
        )
        return (
            *(None if self.random() < 0.05 else value for value in values),
            self.moment(),
        )

    def agreement(self) -> tuple:
        lengths = self.choices(
            [1, 2, 12, 0, -1, None],
            [30, 9, 3, 1, 1, 1],
            k=self.choice([0, 1, 2, 3, 40]),
        )
        return (
            self.skewed(self.customer_ids),
            self.randint(1, 6),
            self.day(),
            self.choice([lengths] * 9 + [None]),
        )

    def saved_score(self) -> tuple:
        """Generate a risk history row. All cutoffs share two run timestamps, one in New York's daylight saving gap."""
        run_key = datetime(2026, 3, 8, self.choice([1, 2, 2]), 30), self.choice(
            _BOUNDARY_DATES[-6:]
        )
        profile = (
            self.choice([None, "ana@mail.example "]),
            *[None] * 6,
            self.choice(_AMOUNTS),
            0,
        )
        return (
            *run_key,
            self.skewed(self.customer_ids),
            *profile,
            self.randint(-1, 4),
            None,
            self.choice([None, "Quiet. "]),
        )

    def message(self) -> tuple:
        row_factories = {
            "customers": self.customer,
            "subscriptions": self.term,
            "payments": self.payment,
        }
        target, row_factory = self.choice(
            [*row_factories.items(), ("sessions", self.session)]
        )
        row_id = self.skewed(self.subscription_ids)
        fields = {}
        for name, value in zip(
            SPECS[target].columns, (row_id, *row_factory()), strict=True
        ):
            random_value = self.random()
            if random_value < 0.93:
                fields[name] = (
                    self.choice(_INVALID_VALUES)
                    if random_value < 0.04
                    else self.json_value(value)
                )
        payload = json.dumps(
            {**fields, "trace": {"hops": [1, 2]}}, ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.15:
            malformed = [
                None,
                "",
                "null",
                "timed out",
                payload[:-1],
                payload[:20],
                f"[{payload}]",
                f"{payload} x",
            ]
            payload = self.choice(
                [
                    *malformed,
                    payload * 2,
                    f"{payload},{payload}",
                    payload.replace('"', "'"),
                    "{}",
                ]
            )
        return (
            self.moment(),
            self.choice([target] * 20 + ["heartbeat", target.upper()]),
            payload,
        )

    def json_value(self, value: object) -> object:
        if isinstance(value, datetime):
            return value.isoformat(timespec="seconds")
        if isinstance(value, date):
            return value.isoformat()
        if (
            isinstance(value, int | Decimal)
            and not isinstance(value, bool)
            and self.random() < 0.2
        ):
            return str(value)
        return (
            float(value + self.choice([0, 0, Decimal("0.005")]))
            if isinstance(value, Decimal)
            else value
        )
