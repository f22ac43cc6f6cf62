"""Reference SQL for the churn reports."""

from ritornello.queries.shared_sql import (
    OPEN_MONTH,
    add_months,
    covers_date,
    trunc_month,
    percent_text,
    terms_with_mrr,
    total,
)

_OBSERVED_MONTHS_CTE = f"calendar AS (SELECT DISTINCT {trunc_month('start_date')} AS first_day FROM subscriptions)"

_ALL_MONTHS_CTE = f"""
calendar AS (
    SELECT CAST(unnest(generate_series({trunc_month("min(start_date)")}, max(start_date), INTERVAL 1 MONTH)) AS DATE)
        AS first_day
    FROM subscriptions
)"""

_MONTH_PAIRS_CTE = f"""
steps AS (
    SELECT a.first_day, b.first_day AS next_day
    FROM calendar a JOIN calendar b ON b.first_day = {add_months("a.first_day", "1")}
)"""

_CHURN_STATUS_CTES = f"""{_MONTH_PAIRS_CTE},
present AS (
    SELECT first_day, t.* FROM calendar JOIN terms_with_mrr t ON {covers_date("t", "first_day")}
    QUALIFY row_number() OVER (PARTITION BY first_day, customer_id ORDER BY start_date DESC, subscription_id DESC) = 1
),
followed AS (
    SELECT p.*, s.next_day, n.mrr AS next_mrr, s.next_day IS NOT NULL AND n.customer_id IS NULL AS is_lost
    FROM present p LEFT JOIN steps s USING (first_day)
    LEFT JOIN present n ON n.customer_id = p.customer_id AND n.first_day = s.next_day
)"""

_CHURN_BASE_CTES = f"{terms_with_mrr()}, {_OBSERVED_MONTHS_CTE}, {_CHURN_STATUS_CTES}"

_MONTH_COLUMN = "strftime(first_day, '%Y-%m') AS month"

OBSERVED_MONTHS = """
SELECT strftime(start_date, '%Y-%m') AS month, count(*) AS started_terms FROM subscriptions GROUP BY month
"""

ACTIVE_AT_MONTH_START = (
    f"WITH {_CHURN_BASE_CTES} SELECT {_MONTH_COLUMN}, customer_id FROM present"
)

SUBSCRIPTION_MRR = f"WITH {terms_with_mrr()} SELECT * FROM terms_with_mrr"

MRR_SNAPSHOT = f"WITH {_CHURN_BASE_CTES} SELECT {_MONTH_COLUMN}, customer_id, subscription_id, plan_id, mrr FROM present"

CUSTOMER_CHURN = f"""
WITH {_CHURN_BASE_CTES}
SELECT {_MONTH_COLUMN}, count(*) AS opening_customers, count(*) FILTER (is_lost) AS lost_customers,
       {percent_text("lost_customers", "opening_customers", 2)} AS churn_pct
FROM followed WHERE next_day IS NOT NULL GROUP BY first_day
"""

LOST_CUSTOMER_RETURNS = f"""
WITH {_CHURN_BASE_CTES}
SELECT customer_id, {_MONTH_COLUMN}, subscription_id, plan_id,
       (SELECT strftime(min(p.first_day), '%Y-%m') FROM present p
        WHERE p.customer_id = f.customer_id AND p.first_day > f.first_day) AS return_month
FROM followed f WHERE is_lost
"""

_REVENUE_CHURN = f"""
SELECT {_MONTH_COLUMN}, {total("mrr")} AS opening_mrr, {total("mrr", "is_lost")} AS lost_mrr,
       {percent_text("coalesce(sum(mrr) FILTER (is_lost), 0)", "sum(mrr)", 2)} AS mrr_churn_pct
FROM followed GROUP BY first_day
"""

MRR_CHURN = f"WITH {_CHURN_BASE_CTES} {_REVENUE_CHURN}"

NORMALIZED_MRR_CHURN = f"WITH {terms_with_mrr('if(plan_id = 5, 12, 1)')}, {_ALL_MONTHS_CTE}, {_CHURN_STATUS_CTES} {_REVENUE_CHURN}"

MRR_MOVEMENTS = f"""
WITH {_CHURN_BASE_CTES},
changes AS (
    SELECT market_id, s.first_day, customer_id,
           max(mrr) FILTER (p.first_day = s.first_day) AS was, max(mrr) FILTER (p.first_day = s.next_day) AS became
    FROM steps s JOIN present p ON p.first_day BETWEEN s.first_day AND s.next_day GROUP BY ALL
)
SELECT market_id, {_MONTH_COLUMN}, {total("was", "true", 6, 24)} AS opening_mrr,
       {total("became", "was IS NULL", 6, 24)} AS gained,
       {total("became - was", "became > was", 6, 24)} AS expansion,
       {total("was - became", "became < was", 6, 24)} AS contraction,
       {total("was", "became IS NULL", 6, 24)} AS lost, {total("became", "true", 6, 24)} AS closing_mrr
FROM changes GROUP BY market_id, first_day
"""

CHURN_BY_SEGMENT = f"""
WITH {terms_with_mrr()}, {_OBSERVED_MONTHS_CTE}, {_MONTH_PAIRS_CTE},
present AS (
    SELECT market_id, plan_id, first_day, customer_id, last(mrr ORDER BY start_date, subscription_id) AS mrr
    FROM calendar JOIN terms_with_mrr t ON {covers_date("t", "first_day")}
    GROUP BY CUBE (market_id, plan_id), first_day, customer_id
)
SELECT p.market_id, p.plan_id, strftime(p.first_day, '%Y-%m') AS month, count(*) AS opening_customers,
       count(*) FILTER (n.customer_id IS NULL) AS lost_customers,
       {total("p.mrr")} AS opening_mrr, {total("p.mrr", "n.customer_id IS NULL")} AS lost_mrr
FROM present p JOIN steps s USING (first_day)
LEFT JOIN present n ON n.customer_id = p.customer_id AND n.first_day = s.next_day
 AND n.market_id IS NOT DISTINCT FROM p.market_id AND n.plan_id IS NOT DISTINCT FROM p.plan_id
GROUP BY p.market_id, p.plan_id, p.first_day
"""

PLAN_MIX_FORECAST = f"""
WITH RECURSIVE firsts AS (SELECT range AS n, {add_months(OPEN_MONTH, "range - 12")} AS first_day FROM range(13)),
states AS (
    SELECT customer_id, n, coalesce(CAST(
        last(plan_id ORDER BY start_date, subscription_id) FILTER ({covers_date("s", "first_day")}) AS VARCHAR
    ), 'lapsed') AS state
    FROM firsts JOIN subscriptions s ON s.start_date <= first_day GROUP BY customer_id, n
),
observed AS (
    SELECT a.state, b.state AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS rate
    FROM states a JOIN states b ON b.customer_id = a.customer_id AND b.n = a.n + 1 GROUP BY a.state, b.state
),
rates AS (
    FROM observed
    UNION ALL
    SELECT DISTINCT state, state, CASE WHEN state IN (SELECT state FROM observed) THEN 0 ELSE 1 END FROM states
),
forecast AS (
    SELECT 0 AS months_ahead, state, CAST(count(*) FILTER (n = 12) AS DOUBLE) AS expected_customers
    FROM states GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_customers * rate)
    FROM forecast JOIN rates USING (state) WHERE months_ahead < 12 GROUP BY months_ahead, next_state
)
SELECT * FROM forecast
"""
