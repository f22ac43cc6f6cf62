"""SQL queries for the expected contents of the streaming tables once all input has arrived."""

from ritornello.queries import cohorts_sql, risk_sql
from ritornello.queries.shared_sql import (
    REVENUE_AGGREGATES,
    NEW_STAGED_DAYS_CTE,
    CONCURRENT_SESSIONS_CTES,
)

STREAM_ACTIVITY_LOAD = f"WITH {NEW_STAGED_DAYS_CTE} SELECT * FROM new_staged_days"

STREAM_DAILY_REVENUE = f"""
SELECT payment_date, currency, count(*) AS attempts, count(*) FILTER (payment_status = 'failed') AS failures, {REVENUE_AGGREGATES}
FROM payments GROUP BY payment_date, currency
"""

STREAM_FAILED_PAYMENTS = risk_sql.RECENT_FAILED_PAYMENTS

STREAM_RISK_SCORES = f"""
SELECT customer_id, avg_minutes, failed_payments, low_activity + failed_payment + expiring + dormant AS risk_score
FROM ({risk_sql.RISK_FLAGS})
"""

STREAM_ACTIVE_MONTHS = cohorts_sql.ACTIVE_MONTHS

STREAM_DEVICE_USAGE = """
SELECT date_trunc('hour', started_at) AS hour_start, device, count(*) AS sessions,
       count(DISTINCT customer_id) AS customers
FROM sessions GROUP BY hour_start, device
"""

STREAM_SESSION_LIMIT_ALERTS = f"""
WITH {CONCURRENT_SESSIONS_CTES}
SELECT session_id, subscription_id, started_at, running, max_sessions
FROM running_sessions JOIN subscriptions USING (subscription_id) JOIN service_plans USING (plan_id)
WHERE running > max_sessions
"""
