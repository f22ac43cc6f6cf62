"""Reference SQL for the pricing, billing and payment reports."""

from ritornello.queries.shared_sql import (
    CUTOFF,
    REVENUE_AGGREGATES,
    OPEN_MONTH,
    SUCCEEDED,
    add_months,
    margin,
    royalty,
    total,
)
from ritornello.queries.terms_sql import SUBSCRIPTION_TERMS_BUILD

LOCALIZED_PRICES = """
SELECT subscription_id, customer_id, plan_id, market_id, start_date, end_date, local_price, currency
FROM subscriptions
JOIN customers USING (customer_id) JOIN markets USING (market_id) JOIN plan_prices USING (plan_id, market_id)
"""

PRICE_COVERAGE = """
SELECT plan_id, market_id, local_price IS NOT NULL AS priced, local_price, count(subscription_id) AS subscriptions
FROM (SELECT plan_id, unnest((SELECT list(market_id) FROM markets)) AS market_id FROM service_plans)
LEFT JOIN plan_prices USING (plan_id, market_id)
LEFT JOIN (FROM subscriptions JOIN customers USING (customer_id)) USING (plan_id, market_id)
GROUP BY ALL
"""

GEO_PRICING_REPORT = f"""
SELECT plan_id, market_id, plan_name, country, currency, local_price,
       {royalty("local_price")} AS royalty, {margin("local_price")} AS margin,
       count(payment_id) AS payments, CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS gross_revenue
FROM plan_prices JOIN service_plans USING (plan_id) JOIN markets USING (market_id)
LEFT JOIN (FROM payments JOIN subscriptions USING (subscription_id)) USING (plan_id, currency)
GROUP BY ALL
"""


def _monthly_charges_sql(default_end_date: str) -> str:
    return f"""
    SELECT subscription_id, CAST(n AS INTEGER) AS charge_no, customer_id,
           {add_months("start_date", "n")} AS charge_date, currency, local_price AS gross_amount
    FROM (
        SELECT *, unnest(range(date_diff('month', start_date, coalesce(end_date, {default_end_date})) + 1)) AS n
        FROM ({LOCALIZED_PRICES}) WHERE plan_id BETWEEN 1 AND 4
    )
    WHERE charge_date <= coalesce(end_date, {default_end_date})"""


MONTHLY_BILLING = _monthly_charges_sql(CUTOFF)

ANNUAL_BILLING = f"""
SELECT subscription_id, 0 AS charge_no, customer_id, start_date AS charge_date, currency, local_price AS gross_amount
FROM ({LOCALIZED_PRICES}) WHERE plan_id = 5
"""

BILLING_RUN = f"""
SELECT *, {royalty("gross_amount")} AS royalty, {margin("gross_amount")} AS margin
FROM ({MONTHLY_BILLING} UNION ALL {ANNUAL_BILLING})
"""

AGREEMENT_BILLING = f"""
WITH extended AS (
    FROM subscriptions UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(s.subscription_id), 0) FROM subscriptions s)
              + row_number() OVER (ORDER BY agreement_id, term_no) AS subscription_id
    FROM ({SUBSCRIPTION_TERMS_BUILD})
)
SELECT subscription_id, charge_no, agreement_id, term_no, c.* EXCLUDE (subscription_id, charge_no)
FROM (WITH subscriptions AS (FROM extended) {BILLING_RUN}) c JOIN extended USING (subscription_id)
"""

DOUBLE_CHARGES = f"""
SELECT payment_id, min(payment_id) OVER charge AS original_payment_id, subscription_id, payment_date, currency,
       gross_amount, count(*) OVER charge AS copies
FROM payments WHERE {SUCCEEDED}
WINDOW charge AS (PARTITION BY subscription_id, payment_date, currency, gross_amount)
QUALIFY payment_id > original_payment_id
"""

BILLING_RECONCILIATION = f"""
WITH due AS (
    SELECT subscription_id, strftime(charge_date, '%Y-%m') AS month, currency, gross_amount AS owed
    FROM ({_monthly_charges_sql(OPEN_MONTH)} UNION ALL {ANNUAL_BILLING}) WHERE charge_date < {OPEN_MONTH}
),
paid AS (
    SELECT subscription_id, strftime(payment_date, '%Y-%m') AS month, count(*) AS n, sum(gross_amount) AS collected,
           list(DISTINCT currency) AS currencies
    FROM payments WHERE {SUCCEEDED} AND payment_date < {OPEN_MONTH} GROUP BY ALL
)
SELECT subscription_id, month, CAST(coalesce(owed, 0) AS DECIMAL(20, 2)) AS due_amount, coalesce(n, 0) AS paid_count,
       CAST(coalesce(collected, 0) AS DECIMAL(20, 2)) AS paid_amount,
       CASE WHEN n IS NULL THEN 'unpaid' WHEN owed IS NULL THEN 'unexpected'
            WHEN currencies <> [currency] THEN 'currency'
            WHEN collected > owed THEN 'overpaid' WHEN collected < owed THEN 'underpaid' END AS finding
FROM due FULL JOIN paid USING (subscription_id, month)
WHERE finding IS NOT NULL
"""

PAYMENT_REVENUE_SPLIT = f"""
SELECT payment_id, currency, gross_amount, payment_status,
       {royalty("gross_amount")} AS royalty, {margin("gross_amount")} AS margin
FROM payments
"""

ROYALTY_STATEMENT = f"""
SELECT * EXCLUDE (refunded), CAST(royalty + margin - gross_revenue AS DECIMAL(20, 2)) AS rounding_gap, refunded
FROM (
    SELECT strftime(payment_date, '%Y-%m') AS month, currency, count(*) FILTER ({SUCCEEDED}) AS paid_count, {REVENUE_AGGREGATES},
           {total("gross_amount", "payment_status = 'refunded'")} AS refunded
    FROM payments WHERE payment_status IN ('succeeded', 'refunded') AND payment_date < {OPEN_MONTH} GROUP BY ALL
)"""

PAYMENT_FAILURE_RATES = """
SELECT strftime(payment_date, '%Y-%m') AS month, market_id, method_id, method_name, count(*) AS attempts,
       count(*) FILTER (payment_status = 'failed') AS failures, failures / attempts AS failure_rate,
       count(DISTINCT customer_id) FILTER (payment_status = 'failed') AS customers_hit
FROM payments
JOIN subscriptions USING (subscription_id) JOIN customers USING (customer_id)
LEFT JOIN payment_methods USING (method_id)
GROUP BY month, market_id, method_id, method_name
"""

FAILED_PAYMENT_RECOVERY = f"""
WITH attempts AS (
    SELECT *, count(*) FILTER ({SUCCEEDED}) OVER in_order AS successes
    FROM payments WINDOW in_order AS (PARTITION BY subscription_id ORDER BY payment_date, payment_id)
)
SELECT f.payment_id, f.subscription_id, f.payment_date,
       row_number() OVER (PARTITION BY f.subscription_id, f.successes ORDER BY f.payment_date, f.payment_id)
           AS failure_no,
       s.payment_id AS recovered_by, CAST(s.payment_date - f.payment_date AS INTEGER) AS days_to_recover
FROM attempts f LEFT JOIN (FROM attempts WHERE {SUCCEEDED}) s
  ON s.subscription_id = f.subscription_id AND s.successes = f.successes + 1
WHERE f.payment_status = 'failed'
"""
