"""Table schemas: columns, defaults and constraints.

These declarations are the single source of truth for reading, loading and auditing.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

ACTIVE = "active"
CANCELLED = "cancelled"
TRIAL = "trial"
SUCCEEDED = "succeeded"
FAILED = "failed"
REFUNDED = "refunded"

NOW = object()
"""Sentinel for columns that default to the row's ingestion timestamp."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str
    required: bool = True
    default: object = None
    max_length: int | None = None
    """Maximum string length, in code points."""
    check: str | None = None
    """SQL check constraint on the row. Only a false result is a violation, so a null passes."""
    parent: str | None = None
    """Table referenced by this foreign key, matched on the column of the same name."""


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and keys."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    """Additional unique constraints, mapping each name to the SQL expressions that form the key."""
    dated_by: str | None = None
    """Date column used to partition and sort the table in the warehouse."""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [f for f in self.fields if f.parent]

    @property
    def id_column(self) -> str:
        return self.primary_key[0]


PAYMENT_METHODS = TableSpec(
    "payment_methods",
    (
        Field("method_id", "bigint"),
        Field("method_name", "string", max_length=30),
        Field("is_active", "boolean", default=True),
    ),
    primary_key=("method_id",),
    unique_keys={"method_name": ("method_name",)},
)

MARKETS = TableSpec(
    "markets",
    (
        Field("market_id", "bigint"),
        Field("country", "string", max_length=50),
        Field("country_code", "string", max_length=2),
        Field("currency", "string", max_length=3),
    ),
    primary_key=("market_id",),
    unique_keys={"country_code": ("country_code",)},
)

SERVICE_PLANS = TableSpec(
    "service_plans",
    (
        Field("plan_id", "bigint"),
        Field("plan_name", "string", max_length=60),
        Field("trial_days", "int", default=0),
        Field("max_sessions", "int", default=1, check="max_sessions BETWEEN 1 AND 6"),
    ),
    primary_key=("plan_id",),
)

PLAN_PRICES = TableSpec(
    "plan_prices",
    (
        Field("plan_id", "bigint", parent="service_plans"),
        Field("market_id", "bigint", parent="markets"),
        Field("local_price", "decimal(10,2)", check="local_price > 0"),
    ),
    primary_key=("plan_id", "market_id"),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("email", "string", max_length=254),
        Field("signup_date", "date"),
        Field("market_id", "bigint", parent="markets"),
        Field("age", "int", check="age BETWEEN 13 AND 99"),
    ),
    primary_key=("customer_id",),
    # Lowercase only A-Z: addresses that differ in the case of a non-ASCII letter are different mailboxes.
    unique_keys={
        "email": (f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')",)
    },
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    (
        Field("subscription_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("plan_id", "bigint", parent="service_plans"),
        Field("start_date", "date"),
        Field("end_date", "date", required=False, check="end_date > start_date"),
        Field(
            "status",
            "string",
            default=ACTIVE,
            max_length=12,
            check=f"status IN {(ACTIVE, CANCELLED, TRIAL)}",
        ),
    ),
    primary_key=("subscription_id",),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("subscription_id", "bigint", parent="subscriptions"),
        Field("method_id", "bigint", parent="payment_methods"),
        Field("currency", "string", max_length=3),
        Field("gross_amount", "decimal(10,2)", check="gross_amount >= 0"),
        Field("payment_date", "date"),
        Field(
            "payment_status",
            "string",
            default=SUCCEEDED,
            max_length=12,
            check=f"payment_status IN {(SUCCEEDED, FAILED, REFUNDED)}",
        ),
    ),
    primary_key=("payment_id",),
    dated_by="payment_date",
)

SESSIONS = TableSpec(
    "sessions",
    (
        Field("session_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("subscription_id", "bigint", parent="subscriptions"),
        Field("started_at", "timestamp_ntz", default=NOW),
        Field("ended_at", "timestamp_ntz", required=False),
        Field("ip_address", "string", required=False, max_length=45),
        Field("device", "string", required=False, max_length=100),
        Field("is_active", "boolean", default=True),
    ),
    primary_key=("session_id",),
)

ACTIVITY = TableSpec(
    "activity",
    (
        Field("activity_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("activity_date", "date"),
        Field("minutes", "int", default=0, check="minutes >= 0"),
        Field("songs", "int", default=0, check="songs >= 0"),
    ),
    primary_key=("activity_id",),
    unique_keys={"customer_day": ("customer_id", "activity_date")},
    dated_by="activity_date",
)

ACTIVITY_STAGE = TableSpec(
    "activity_stage",
    (
        Field("customer_id", "bigint", parent="customers"),
        Field("activity_date", "date"),
        Field("minutes", "int", check="minutes BETWEEN 0 AND 32767"),
        Field("staged_at", "timestamp_ntz"),
    ),
)

AGREEMENTS = TableSpec(
    "agreements",
    (
        Field("agreement_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("plan_id", "bigint"),
        Field("first_start", "date"),
        Field("term_months", "array<int>", required=False),
    ),
    primary_key=("agreement_id",),
)

INTAKE_MESSAGES = TableSpec(
    "intake_messages",
    (
        Field("message_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("target_table", "string"),
        Field("payload", "string", required=False),
    ),
)

RISK_HISTORY = TableSpec(
    "risk_history",
    (
        Field("report_id", "bigint"),
        Field("run_ts", "timestamp_ntz", default=NOW),
        Field("as_of", "date"),
        Field("customer_id", "bigint", parent="customers"),
        Field("email", "string", required=False),
        Field("country", "string", required=False),
        Field("age", "int", required=False),
        Field("plan_name", "string", required=False),
        Field("start_date", "date", required=False),
        Field("end_date", "date", required=False),
        Field("tenure_days", "int", required=False),
        Field("avg_minutes", "decimal(10,2)", required=False),
        Field("failed_payments", "bigint", required=False),
        Field("risk_score", "int"),
        Field("risk_tier", "string", required=False),
        Field("diagnosis", "string", required=False),
    ),
    primary_key=("report_id",),
)

BASE_TABLES = (
    PAYMENT_METHODS,
    MARKETS,
    SERVICE_PLANS,
    PLAN_PRICES,
    CUSTOMERS,
    SUBSCRIPTIONS,
    PAYMENTS,
    SESSIONS,
    ACTIVITY,
)
"""Core business tables in foreign key dependency order, parents first."""

FEEDS = (ACTIVITY_STAGE, AGREEMENTS, INTAKE_MESSAGES)
"""Raw input feeds that are loaded into the base tables."""

SPECS = {spec.name: spec for spec in (*BASE_TABLES, *FEEDS, RISK_HISTORY)}
"""Input table specs, keyed by table name."""
