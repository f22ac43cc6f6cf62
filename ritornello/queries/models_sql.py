"""Churn model features and labels in plain SQL."""

from ritornello.queries.shared_sql import CUTOFF, covers_date


def _behaviour_features_sql(date_filter: str) -> str:
    return f"""
    coalesce((SELECT avg(minutes) FROM activity a WHERE a.customer_id = c.customer_id AND activity_date {date_filter}), 0)
        AS avg_minutes,
    (SELECT count(*) FROM payments JOIN subscriptions held USING (subscription_id)
     WHERE held.customer_id = c.customer_id AND payment_status = 'failed' AND payment_date {date_filter}) AS failed_payments
    """


CHURN_FEATURES = f"""
SELECT subscription_id, customer_id, age, market_id,
       CAST(coalesce(end_date, {CUTOFF}) - start_date AS INTEGER) AS tenure_days,
       {_behaviour_features_sql("IS NOT NULL")}, CAST(status <> 'active' AS INTEGER) AS churn
FROM subscriptions JOIN customers c USING (customer_id)
"""

_FROM_CUSTOMER_SUBSCRIPTIONS = (
    "FROM subscriptions s WHERE s.customer_id = c.customer_id"
)

CHURN_FORECAST_EXAMPLES = f"""
SELECT customer_id, age, market_id,
       CAST(DATE '2026-05-18' - (SELECT min(start_date) {_FROM_CUSTOMER_SUBSCRIPTIONS}) AS INTEGER) AS tenure_days,
       {_behaviour_features_sql("BETWEEN DATE '2026-04-18' AND DATE '2026-05-18'")},
       CAST(NOT EXISTS ({_FROM_CUSTOMER_SUBSCRIPTIONS} AND {covers_date("s", "DATE '2026-06-17'")}) AS INTEGER) AS churned
FROM customers c WHERE EXISTS ({_FROM_CUSTOMER_SUBSCRIPTIONS} AND {covers_date("s", "DATE '2026-05-18'")})
"""
