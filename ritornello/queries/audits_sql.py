"""Reference SQL for the data quality audits."""

from ritornello.queries.shared_sql import CUTOFF, EMAIL_KEY

_REQUIRED_COLUMNS = {
    "payment_methods": "method_id method_name is_active",
    "markets": "market_id country country_code currency",
    "service_plans": "plan_id plan_name trial_days max_sessions",
    "plan_prices": "plan_id market_id local_price",
    "customers": "customer_id email signup_date market_id age",
    "subscriptions": "subscription_id customer_id plan_id start_date status",
    "payments": "payment_id subscription_id method_id currency gross_amount payment_date payment_status",
    "sessions": "session_id customer_id subscription_id started_at is_active",
    "activity": "activity_id customer_id activity_date minutes songs",
}

_MAX_LENGTHS = [
    ("payment_methods", "method_name", 30),
    ("markets", "country", 50),
    ("markets", "country_code", 2),
    ("markets", "currency", 3),
    ("service_plans", "plan_name", 60),
    ("customers", "email", 254),
    ("subscriptions", "status", 12),
    ("payments", "currency", 3),
    ("payments", "payment_status", 12),
    ("sessions", "ip_address", 45),
    ("sessions", "device", 100),
]

_CHECKS = [
    ("service_plans", "max_sessions", "BETWEEN 1 AND 6"),
    ("plan_prices", "local_price", "> 0"),
    ("customers", "age", "BETWEEN 13 AND 99"),
    ("subscriptions", "status", "IN ('active', 'cancelled', 'trial')"),
    ("subscriptions", "end_date", "> start_date"),
    ("payments", "gross_amount", ">= 0"),
    ("payments", "payment_status", "IN ('succeeded', 'failed', 'refunded')"),
    ("activity", "minutes", ">= 0"),
    ("activity", "songs", ">= 0"),
]

_VIOLATION_PREDICATES = [
    *(
        (table, column, "not_null", f"{column} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    ),
    *(
        (table, column, "length", f"length({column}) > {max_length}")
        for table, column, max_length in _MAX_LENGTHS
    ),
    *(
        (table, column, "check", f"NOT ({column} {condition})")
        for table, column, condition in _CHECKS
    ),
]

_KEYS = [
    *(
        (table, "primary", columns.split()[0])
        for table, columns in _REQUIRED_COLUMNS.items()
        if table != "plan_prices"
    ),
    ("plan_prices", "primary", "plan_id || '|' || market_id"),
    ("payment_methods", "method_name", "method_name"),
    ("markets", "country_code", "country_code"),
    ("customers", "email", EMAIL_KEY),
    ("activity", "customer_day", "customer_id || '|' || activity_date"),
]

_FOREIGN_KEYS = [
    ("plan_prices", "plan_id", "service_plans"),
    ("plan_prices", "market_id", "markets"),
    ("customers", "market_id", "markets"),
    ("subscriptions", "customer_id", "customers"),
    ("subscriptions", "plan_id", "service_plans"),
    ("payments", "subscription_id", "subscriptions"),
    ("payments", "method_id", "payment_methods"),
    ("sessions", "customer_id", "customers"),
    ("sessions", "subscription_id", "subscriptions"),
    ("activity", "customer_id", "customers"),
]

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _REQUIRED_COLUMNS
)

OVERLAPPING_SUBSCRIPTIONS = """
SELECT a.customer_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       a.start_date AS start_a, a.end_date AS end_a, b.start_date AS start_b
FROM subscriptions a JOIN subscriptions b USING (customer_id)
WHERE a.subscription_id < b.subscription_id
  AND a.start_date < coalesce(b.end_date, DATE '9999-12-31') AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
"""

OVERLAP_COUNTS = f"SELECT customer_id, count(*) AS pairs FROM ({OVERLAPPING_SUBSCRIPTIONS}) GROUP BY customer_id"

UNCOVERED_ACTIVITY = f"""
SELECT activity_id, customer_id, activity_date
FROM activity a ANTI JOIN subscriptions s
  ON s.customer_id = a.customer_id AND a.activity_date BETWEEN s.start_date AND coalesce(s.end_date, {CUTOFF})
"""

ORPHAN_PAYMENTS = "SELECT payment_id, method_id FROM payments ANTI JOIN payment_methods USING (method_id)"

ORPHAN_SESSIONS = "SELECT session_id, subscription_id FROM sessions ANTI JOIN subscriptions USING (subscription_id)"

INTEGRITY_AUDIT = f"""
SELECT *, found = expected AS passed FROM (
    SELECT 'row_count' AS check_name, table_name, row_count AS found, CAST(NULL AS BIGINT) AS expected
    FROM ({TABLE_COUNTS})
    UNION ALL SELECT 'overlapping_terms', 'subscriptions', count(*), 0 FROM ({OVERLAPPING_SUBSCRIPTIONS})
    UNION ALL SELECT 'uncovered_activity', 'activity', count(*), 0 FROM ({UNCOVERED_ACTIVITY})
    UNION ALL SELECT 'unknown_method', 'payments', count(*), 0 FROM ({ORPHAN_PAYMENTS})
    UNION ALL SELECT 'unknown_subscription', 'sessions', count(*), 0 FROM ({ORPHAN_SESSIONS})
    UNION ALL SELECT 'price_rows', 'plan_prices', count(*),
                     (SELECT count(*) FROM service_plans) * (SELECT count(*) FROM markets) FROM plan_prices
)"""

CHECK_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations "
    f"FROM {table} WHERE {predicate}"
    for table, column, rule, predicate in _VIOLATION_PREDICATES
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{key_name}' AS key_name, CAST({key_expr} AS VARCHAR) AS key_value, count(*) AS copies "
    f"FROM {table} GROUP BY key_value HAVING copies > 1"
    for table, key_name, key_expr in _KEYS
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent_table}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {column}) AS missing_keys FROM {table} ANTI JOIN {parent_table} USING ({column})"
    for table, column, parent_table in _FOREIGN_KEYS
)
