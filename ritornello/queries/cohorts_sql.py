"""Reference SQL for the cohort reports."""

from ritornello.queries.shared_sql import (
    FIRST_TERMS_CTE,
    OPEN_MONTH,
    SUCCEEDED,
    add_months,
    trunc_month,
    percent_text,
    rounded_ratio,
    total,
)

_COHORT_MEMBERS_CTES = f"""{FIRST_TERMS_CTE},
members AS (
    SELECT customer_id, market_id, plan_id, {trunc_month("start_date")} AS joined
    FROM first_terms JOIN customers USING (customer_id) WHERE start_date < {OPEN_MONTH}
)"""

_ACTIVE_MONTHS_CTE = f"""
active AS (
    SELECT customer_id, {trunc_month("day")} AS active_month, bool_or(paying) AS paid, bool_or(NOT paying) AS listened
    FROM (
        SELECT customer_id, payment_date AS day, true AS paying
        FROM payments JOIN subscriptions USING (subscription_id) WHERE {SUCCEEDED}
        UNION ALL
        SELECT customer_id, activity_date, false FROM activity WHERE minutes > 0
    )
    WHERE day < {OPEN_MONTH} GROUP BY ALL
)"""


def _retention_matrix_sql(
    segment_filter: str, country_expr: str, plan_name_expr: str
) -> str:
    def build_retention_column(offset: int) -> str:
        retained_count = f"nullif(count(*) FILTER (date_diff('month', joined, active_month) = {offset}), 0)"
        return f"coalesce({percent_text(retained_count, 'count(DISTINCT customer_id)', 1)}, '—') AS month_{offset}"

    return f"""
    WITH {_COHORT_MEMBERS_CTES}, {_ACTIVE_MONTHS_CTE}
    SELECT strftime(joined, '%Y-%m') AS cohort, coalesce({country_expr}, 'GLOBAL') AS country,
           coalesce({plan_name_expr}, 'TODOS') AS plan_name, count(DISTINCT customer_id) AS cohort_size,
           '100.0%' AS month_0, {", ".join(map(build_retention_column, range(1, 7)))}
    FROM members LEFT JOIN active USING (customer_id) WHERE {segment_filter} GROUP BY joined"""


RETENTION_MATRIX = _retention_matrix_sql("true", "NULL", "NULL")

RETENTION_MATRIX_SEGMENT = _retention_matrix_sql(
    "market_id = 4 AND plan_id = 2",
    "(SELECT m.country FROM markets m WHERE m.market_id = 4)",
    "(SELECT p.plan_name FROM service_plans p WHERE p.plan_id = 2)",
)

RETENTION_BY_SEGMENT = f"""
WITH {_COHORT_MEMBERS_CTES}, {_ACTIVE_MONTHS_CTE},
followed AS (
    SELECT *, {add_months("joined", "month_offset")} AS active_month
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS month_offset FROM members)
)
SELECT market_id, plan_id, strftime(joined, '%Y-%m') AS cohort, month_offset, count(*) AS cohort_size,
       count(paid) AS active_customers, active_customers / cohort_size AS retention
FROM followed LEFT JOIN active USING (customer_id, active_month)
WHERE active_month < {OPEN_MONTH} GROUP BY CUBE (market_id, plan_id), joined, month_offset
"""

COHORT_SIZES = f"""
WITH {_COHORT_MEMBERS_CTES} SELECT strftime(joined, '%Y-%m') AS cohort, count(*) AS cohort_size FROM members GROUP BY joined
"""

ACTIVE_MONTHS = f"""
WITH {_ACTIVE_MONTHS_CTE} SELECT customer_id, strftime(active_month, '%Y-%m') AS month, paid, listened FROM active
"""

COHORT_ACTIVITY = f"""
WITH {_COHORT_MEMBERS_CTES}, {_ACTIVE_MONTHS_CTE}
SELECT strftime(joined, '%Y-%m') AS cohort,
       CAST(greatest(date_diff('month', joined, active_month), 0) AS INTEGER) AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, count(*) OVER (PARTITION BY joined) AS cohort_size FROM members) JOIN active USING (customer_id)
GROUP BY ALL
"""

CUSTOMER_REVENUE = f"""
SELECT customer_id, {total("gross_amount")} AS revenue
FROM payments JOIN subscriptions USING (subscription_id) WHERE {SUCCEEDED} GROUP BY customer_id
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH {FIRST_TERMS_CTE}
SELECT customer_id, market_id, strftime(f.start_date, '%Y-%m') AS cohort, f.plan_id AS first_plan_id,
       count(DISTINCT s.subscription_id) AS terms, count(payment_id) AS paid_count,
       {total("gross_amount")} AS revenue, max(payment_date) AS last_paid
FROM first_terms f JOIN customers USING (customer_id) JOIN subscriptions s USING (customer_id)
LEFT JOIN payments p ON p.subscription_id = s.subscription_id AND {SUCCEEDED}
GROUP BY ALL
"""

_COHORT_TOTALS = f"""
count(*) AS cohort_size, {total("c.revenue")} AS revenue, {rounded_ratio("sum(c.revenue)", "count(*)", 2)} AS avg_ltv
FROM ({CUSTOMER_LIFETIME_VALUE}) c"""

COHORT_LTV = f"SELECT cohort, {_COHORT_TOTALS} GROUP BY cohort"

COHORT_LTV_BY_CURRENCY = f"""
SELECT currency, cohort, {_COHORT_TOTALS} LEFT JOIN markets USING (market_id) GROUP BY currency, cohort
"""

LTV_BY_SEGMENT = f"""
SELECT market_id, first_plan_id AS plan_id, cohort, {_COHORT_TOTALS} GROUP BY CUBE (market_id, first_plan_id), cohort
"""

LTV_CURVE = f"""
WITH {_COHORT_MEMBERS_CTES},
months AS (
    SELECT *, CAST(unnest(range(date_diff('month', joined, {OPEN_MONTH}))) AS INTEGER) AS month_offset
    FROM (SELECT market_id, joined, count(*) AS cohort_size FROM members GROUP BY ALL)
),
paid AS (
    SELECT market_id, joined, greatest(date_diff('month', joined, payment_date), 0) AS paid_offset, gross_amount
    FROM payments JOIN subscriptions USING (subscription_id) JOIN members USING (customer_id)
    WHERE {SUCCEEDED} AND payment_date < {OPEN_MONTH}
)
SELECT market_id, strftime(joined, '%Y-%m') AS cohort, month_offset, cohort_size,
       {total("gross_amount", "paid_offset = month_offset")} AS revenue,
       {total("gross_amount", "paid_offset <= month_offset")} AS cumulative_revenue,
       {rounded_ratio("cumulative_revenue", "cohort_size", 2)} AS cumulative_ltv
FROM months LEFT JOIN paid USING (market_id, joined) GROUP BY market_id, joined, month_offset, cohort_size
"""
