"""SQL fragments shared across reports."""

CUTOFF = "DATE '2026-06-18'"
OPEN_MONTH = "DATE '2026-06-01'"
SUCCEEDED = "payment_status = 'succeeded'"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, precision: int = 20
) -> str:
    """Build SQL for the ratio of two values with at most six decimal places, rounding ties away from zero.

    Uses integer arithmetic because DuckDB would otherwise divide the values as doubles.
    """
    dividend, divisor = (
        f"CAST(({operand}) * 1000000 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    abs_quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    signed_quotient = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({abs_quotient}) AS DECIMAL(30, 0))"
    )
    return f"CAST({signed_quotient} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percent_text(numerator: str, denominator: str, scale: int) -> str:
    return f"CAST({rounded_ratio(f'100 * {numerator}', denominator, scale)} AS VARCHAR) || '%'"


def covers_date(table_alias: str, date_expr: str) -> str:
    return f"({table_alias}.start_date <= {date_expr} AND coalesce({table_alias}.end_date, DATE '9999-12-31') >= {date_expr})"


def trunc_month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def add_months(date_expr: str, months: str) -> str:
    return f"CAST({date_expr} + to_months(CAST({months} AS INTEGER)) AS DATE)"


def royalty(amount: str) -> str:
    return f"CAST(round({amount} * 0.70, 2) AS DECIMAL(10, 2))"


def margin(amount: str) -> str:
    return f"CAST(round({amount} * 0.30, 2) AS DECIMAL(10, 2))"


def total(
    amount: str, predicate: str = "true", scale: int = 2, precision: int = 20
) -> str:
    return f"CAST(round(coalesce(sum({amount}) FILTER ({predicate}), 0), {scale}) AS DECIMAL({precision}, {scale}))"


def terms_with_mrr(months_per_payment: str = "1") -> str:
    mrr_expr = rounded_ratio("p.revenue", f"p.paid_count * {months_per_payment}", 6)
    return f"""
    terms_with_mrr AS (
        SELECT s.*, c.market_id, CAST(coalesce({mrr_expr}, 0) AS DECIMAL(14, 6)) AS mrr
        FROM subscriptions s
        JOIN customers c USING (customer_id)
        LEFT JOIN (
            SELECT subscription_id, sum(gross_amount) AS revenue, count(*) AS paid_count
            FROM payments WHERE {SUCCEEDED} GROUP BY subscription_id
        ) p USING (subscription_id)
    )"""


REVENUE_AGGREGATES = f"""
    {total("gross_amount", SUCCEEDED)} AS gross_revenue,
    {total(royalty("gross_amount"), SUCCEEDED)} AS royalty,
    {total(margin("gross_amount"), SUCCEEDED)} AS margin"""

FIRST_TERMS_CTE = """
first_terms AS (
    SELECT * FROM subscriptions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date, subscription_id) = 1
)"""

CONCURRENT_SESSIONS_CTES = """
timed AS (
    SELECT session_id, subscription_id, started_at, coalesce(ended_at, TIMESTAMP 'infinity') AS ended_at
    FROM sessions WHERE ended_at > started_at OR (ended_at IS NULL AND is_active)
),
running_sessions AS (
    SELECT s.session_id, s.subscription_id, s.started_at, count(*) AS running
    FROM timed s JOIN timed o
      ON o.subscription_id = s.subscription_id AND o.started_at <= s.started_at AND o.ended_at > s.started_at
    WHERE o.started_at < s.started_at OR o.session_id <= s.session_id
    GROUP BY ALL
)"""

NEW_STAGED_DAYS_CTE = """
new_staged_days AS (
    SELECT customer_id, activity_date, minutes, minutes // 3 AS songs, staged_at
    FROM activity_stage s
    WHERE activity_date IS NOT NULL AND minutes BETWEEN 0 AND 32767
      AND customer_id IN (SELECT customer_id FROM customers)
      AND NOT EXISTS (FROM activity a WHERE a.customer_id = s.customer_id AND a.activity_date = s.activity_date)
    QUALIFY row_number() OVER (PARTITION BY customer_id, activity_date ORDER BY staged_at, minutes DESC) = 1
)"""

EMAIL_KEY = "translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
