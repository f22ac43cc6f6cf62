"""Plain SQL equivalents of the load jobs' outputs."""

from ritornello.queries import audits_sql, churn_sql, cohorts_sql, risk_sql
from ritornello.queries.shared_sql import (
    CUTOFF,
    EMAIL_KEY,
    NEW_STAGED_DAYS_CTE,
    covers_date,
)

_PARENT_TABLES = {
    "market_id": "markets",
    "plan_id": "service_plans",
    "method_id": "payment_methods",
    "customer_id": "customers",
    "subscription_id": "subscriptions",
}

# Per table: (invalid-row predicate, foreign key columns, unique key other than the primary key).
_RULES = {
    "payment_methods": ("length(method_name) > 30", [], "method_name"),
    "markets": (
        "length(country) > 50 OR length(country_code) > 2 OR length(currency) > 3",
        [],
        "country_code",
    ),
    "service_plans": (
        "length(plan_name) > 60 OR max_sessions NOT BETWEEN 1 AND 6",
        [],
        None,
    ),
    "plan_prices": ("local_price <= 0", ["plan_id", "market_id"], None),
    "customers": (
        "length(email) > 254 OR age NOT BETWEEN 13 AND 99",
        ["market_id"],
        EMAIL_KEY,
    ),
    "subscriptions": (
        "end_date <= start_date OR status NOT IN ('active', 'cancelled', 'trial')",
        ["customer_id", "plan_id"],
        None,
    ),
    "payments": (
        "gross_amount < 0 OR length(currency) > 3 OR payment_status NOT IN ('succeeded', 'failed', 'refunded')",
        ["subscription_id", "method_id"],
        None,
    ),
    "sessions": (
        "length(ip_address) > 45 OR length(device) > 100",
        ["customer_id", "subscription_id"],
        None,
    ),
    "activity": (
        "minutes < 0 OR songs < 0",
        ["customer_id"],
        "customer_id, activity_date",
    ),
}


def _orphan_predicate(table: str, parent_template: str = "{}") -> str:
    predicates = [
        f"{key} NOT IN (SELECT p.{key} FROM {parent_template.format(_PARENT_TABLES[key])} p)"
        for key in _RULES[table][1]
    ]
    return " OR ".join(predicates) or "false"


def _validation_cte(table: str) -> str:
    is_invalid, _, unique_key = _RULES[table]
    is_orphan = _orphan_predicate(table, "(FROM checked_{} WHERE outcome = 'loaded')")
    is_duplicate = (
        f"row_number() OVER (PARTITION BY fault, {unique_key} ORDER BY row_id) > 1"
        if unique_key
        else "false"
    )
    return f"""checked_{table} AS (
        SELECT *, coalesce(fault, if({is_duplicate}, 'duplicate', 'loaded')) AS outcome
        FROM (
            SELECT *, #1 AS row_id, CASE WHEN {is_invalid} THEN 'invalid' WHEN {is_orphan} THEN 'orphan' END AS fault
            FROM {table}
        ))"""


_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{outcome}') AS {outcome}"
    for outcome in ("loaded", "invalid", "orphan", "duplicate")
)

WAREHOUSE_LOAD = f"WITH {', '.join(map(_validation_cte, _RULES))} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_read, {_OUTCOME_COUNTS} FROM checked_{table}"
    for table in _RULES
)

NIGHTLY_ACTIVITY_LOAD = f"""
WITH {NEW_STAGED_DAYS_CTE}
SELECT (SELECT coalesce(max(activity_id), 0) FROM activity)
       + row_number() OVER (ORDER BY staged_at, customer_id, activity_date) AS activity_id,
       customer_id, activity_date, minutes, songs
FROM new_staged_days
"""

_LOADED_TABLE_CTES = ", ".join(
    f"{table} AS (SELECT * EXCLUDE (row_id, fault, outcome) FROM checked_{table} WHERE outcome = 'loaded')"
    for table in _RULES
)

# Nested CTEs shadow the table names, so each step reads the previous step's output.
WAREHOUSE_DAILY_RISK = f"""
WITH {", ".join(map(_validation_cte, _RULES))} FROM (
    WITH {_LOADED_TABLE_CTES}, {NEW_STAGED_DAYS_CTE}, extended AS (FROM activity UNION ALL BY NAME FROM new_staged_days) FROM (
        WITH activity AS (FROM extended) {risk_sql.report("short_mean", "risk_score > 0", "DATE '2026-06-28'")}))
"""

_TYPE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "INTEGER": r"-?\d+",
    "DECIMAL(10, 2)": r"-?\d+(\.\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d",
}


def _parsed_messages_ctes(
    table: str,
    column_types: dict[str, str],
    defaults: dict[str, str],
    optional: tuple[str, ...] = (),
) -> str:
    """Build SQL that parses the table's messages into typed columns plus `fault`, which is null for valid messages."""

    def parse_field_sql(name: str) -> str:
        sql_type = column_types[name]
        raw_value = f"(doc ->> '$.{name}')"
        pattern = _TYPE_PATTERNS.get(sql_type)
        matches_type = (
            f"regexp_full_match({raw_value}, '{pattern}')"
            if pattern
            else f"json_type(doc, '$.{name}') = '{sql_type}'"
        )
        is_omitted = f"json_type(doc, '$.{name}') IS NULL"
        return f"CASE WHEN {is_omitted} THEN {defaults.get(name, 'NULL')} WHEN {matches_type} THEN TRY_CAST({raw_value} AS {sql_type}) END"

    has_parse_error = " OR ".join(
        f"(json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL)"
        for name in column_types
    )
    has_missing_field = " OR ".join(
        f"{name} IS NULL" for name in column_types if name not in optional
    )
    return f"""messages AS (
        SELECT message_id, {", ".join(column_types)},
               CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR {has_parse_error} THEN 'malformed'
                    WHEN {has_missing_field} THEN 'missing' WHEN {_RULES[table][0]} THEN 'invalid'
                    WHEN {_orphan_predicate(table)} THEN 'orphan' END AS fault
        FROM (
            SELECT message_id, doc, {", ".join(f"{parse_field_sql(name)} AS {name}" for name in column_types)}
            FROM (
                SELECT DISTINCT message_id, received_at, TRY_CAST(payload AS JSON) AS doc
                FROM intake_messages WHERE target_table = '{table}'
            )
        ))"""


def _intake_sql(
    table: str,
    id_column: str,
    column_types: dict[str, str],
    defaults: dict[str, str],
    optional: tuple[str, ...] = (),
    is_duplicate: str = "false",
) -> str:
    next_id = f"(SELECT coalesce(max(t.{id_column}), 0) FROM {table} t) + row_number() OVER by_outcome"
    output_columns = {
        id_column: next_id,
        **{name: f"m.{name}" for name in column_types},
    }
    return f"""
    WITH {_parsed_messages_ctes(table, column_types, defaults, optional)}
    SELECT message_id, outcome,
           {", ".join(f"CASE WHEN outcome = 'loaded' THEN {expr} END AS {name}" for name, expr in output_columns.items())}
    FROM (SELECT *, coalesce(fault, if({is_duplicate}, 'duplicate', 'loaded')) AS outcome FROM messages) m
    WINDOW by_outcome AS (PARTITION BY outcome ORDER BY message_id)"""


CUSTOMER_INTAKE = _intake_sql(
    "customers",
    "customer_id",
    {
        "email": "VARCHAR",
        "signup_date": "DATE",
        "market_id": "BIGINT",
        "age": "INTEGER",
    },
    defaults={},
    is_duplicate=f"{EMAIL_KEY} IN (SELECT {EMAIL_KEY} FROM customers) "
    f"OR row_number() OVER (PARTITION BY fault, {EMAIL_KEY} ORDER BY message_id) > 1",
)

PAYMENT_INTAKE = _intake_sql(
    "payments",
    "payment_id",
    {
        "subscription_id": "BIGINT",
        "method_id": "BIGINT",
        "currency": "VARCHAR",
        "gross_amount": "DECIMAL(10, 2)",
        "payment_date": "DATE",
        "payment_status": "VARCHAR",
    },
    defaults={"payment_status": "'succeeded'"},
)

SESSION_INTAKE = _intake_sql(
    "sessions",
    "session_id",
    {
        "customer_id": "BIGINT",
        "subscription_id": "BIGINT",
        "started_at": "TIMESTAMP",
        "ended_at": "TIMESTAMP",
        "ip_address": "VARCHAR",
        "device": "VARCHAR",
        "is_active": "BOOLEAN",
    },
    defaults={"started_at": "received_at", "is_active": "true"},
    optional=("ended_at", "ip_address", "device"),
)

_SUBSCRIPTION_TYPES = {
    "subscription_id": "BIGINT",
    "customer_id": "BIGINT",
    "plan_id": "BIGINT",
    "start_date": "DATE",
    "end_date": "DATE",
    "status": "VARCHAR",
}

SUBSCRIPTION_UPSERT = f"""
WITH {_parsed_messages_ctes("subscriptions", _SUBSCRIPTION_TYPES, {"status": "'active'"}, ("end_date",))},
winners AS (FROM messages WHERE fault IS NULL QUALIFY message_id = max(message_id) OVER (PARTITION BY subscription_id))
SELECT * EXCLUDE (message_id, fault),
       if(subscription_id IN (SELECT subscription_id FROM subscriptions), 'updated', 'inserted') AS action, message_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM subscriptions ANTI JOIN winners USING (subscription_id)
"""

_LOOKUPS = {
    "customers_by_market": "customers WHERE market_id = 5 AND year(signup_date) = 2025",
    "customers_by_email": "customers WHERE email = (SELECT arg_max(email, customer_id) FROM customers)",
    "subscriptions_current": f"subscriptions WHERE status = 'active' AND coalesce(end_date >= {CUTOFF}, true)",
    "subscriptions_covering": "subscriptions s WHERE "
    + covers_date("s", "DATE '2026-01-01'"),
    "payments_failed": "payments WHERE payment_status = 'failed' AND payment_date >= DATE '2026-05-19'",
    "sessions_active": "sessions WHERE is_active",
    "activity_recent": "activity WHERE activity_date >= DATE '2026-06-11'",
    "activity_by_customer": "activity WHERE customer_id = (SELECT min(customer_id) FROM activity) "
    "AND strftime(activity_date, '%Y-%m') = '2026-05'",
}

QUERY_LAYOUT_WRITE = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id "
    f"FROM (SELECT #1 AS id FROM {source_sql})"
    for name, source_sql in _LOOKUPS.items()
)

_REFRESH_STEPS = {
    "integrity_audit": audits_sql.INTEGRITY_AUDIT,
    "retention_matrix": cohorts_sql.RETENTION_MATRIX,
    "customer_churn": churn_sql.CUSTOMER_CHURN,
    "mrr_churn": churn_sql.MRR_CHURN,
    "cohort_ltv": cohorts_sql.COHORT_LTV,
    "risk_report_saved": risk_sql.RISK_REPORT_SAVED,
    "risk_summary": risk_sql.RISK_SUMMARY,
}

FULL_REFRESH = " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{report}' AS report, count(*) AS row_count FROM ({statement})"
    for step_no, (report, statement) in enumerate(_REFRESH_STEPS.items(), 1)
)
