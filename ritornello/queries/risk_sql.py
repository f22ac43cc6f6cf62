"""The risk reports in plain SQL."""

from ritornello.queries.shared_sql import (
    CUTOFF,
    covers_date,
    rounded_ratio,
    terms_with_mrr,
    total,
)

_MONTH_BEFORE = "DATE '2026-05-18'"


def _activity_summary_sql(start_date: str, end_date: str = "DATE '9999-12-31'") -> str:
    return f"""
    SELECT customer_id, CAST(sum(a.minutes) AS BIGINT) AS minutes, count(*) AS activity_rows,
           avg(a.minutes) AS avg_minutes, count(DISTINCT activity_date) AS active_days
    FROM activity a WHERE activity_date BETWEEN {start_date} AND {end_date} GROUP BY customer_id"""


def _failed_payments_sql(start_date: str, end_date: str = "DATE '9999-12-31'") -> str:
    return f"""
    SELECT customer_id, count(*) AS failed_payments, min(payment_date) AS first_failed, max(payment_date) AS last_failed
    FROM payments JOIN subscriptions USING (subscription_id)
    WHERE payment_status = 'failed' AND payment_date BETWEEN {start_date} AND {end_date} GROUP BY customer_id"""


def _risk_scores_sql(
    as_of: str = CUTOFF,
    thresholds: tuple[int, ...] = (30, 7, 30, 15, 180),
    point_in_time: bool = False,
) -> str:
    low_minutes, activity_days, failed_days, expiry_days, tenure_days = thresholds
    window_end = as_of if point_in_time else "DATE '9999-12-31'"
    is_current = (
        covers_date("s", as_of)
        if point_in_time
        else f"status = 'active' AND coalesce(end_date >= {as_of}, true)"
    )
    return f"""(
    SELECT customer_id, email, market_id, age, subscription_id, plan_id, plan_name, start_date, end_date,
           CAST({as_of} - start_date AS INTEGER) AS tenure_days,
           coalesce(l.avg_minutes, 0) AS mean, coalesce(l.active_days, 0) AS days_listened,
           CAST(coalesce({rounded_ratio("l.minutes", "l.activity_rows", 2)}, 0) AS DECIMAL(10, 2)) AS short_mean,
           coalesce(f.failed_payments, 0) AS failures,
           CAST(days_listened > 0 AND mean < {low_minutes} AS INTEGER) AS low_activity,
           CAST(failures > 0 AS INTEGER) AS failed_payment,
           CAST(coalesce(end_date BETWEEN {as_of} AND {as_of} + {expiry_days}, false)
                AND plan_name NOT ILIKE '%anual%' AS INTEGER) AS expiring,
           CAST(tenure_days > {tenure_days} AND mean < {low_minutes / 2} AS INTEGER) AS dormant,
           low_activity + failed_payment + expiring + dormant AS risk_score
    FROM (
        FROM subscriptions s WHERE {is_current}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) = 1
    )
    JOIN customers USING (customer_id) JOIN service_plans USING (plan_id)
    LEFT JOIN ({_activity_summary_sql(f"{as_of} - {activity_days}", window_end)}) l USING (customer_id)
    LEFT JOIN ({_failed_payments_sql(f"{as_of} - {failed_days}", window_end)}) f USING (customer_id))"""


def report(avg_minutes_column: str, predicate: str, as_of: str = CUTOFF) -> str:
    return f"""
    SELECT customer_id, email, country, age, plan_name, start_date, end_date, tenure_days, {avg_minutes_column} AS avg_minutes,
           failures AS failed_payments, risk_score,
           ['Bajo - Sin acción inmediata', 'Medio - Monitorear', 'Alto - Ofrecer descuento o engagement',
            'Muy Alto - Contactar inmediatamente'][least(risk_score, 3) + 1] AS risk_tier,
           repeat('Baja actividad. ', low_activity) || repeat('Pagos fallidos. ', failed_payment)
           || repeat('Suscripción por vencer. ', expiring) || repeat('Antiguo e inactivo. ', dormant)
           || if(risk_score = 0, 'Cliente saludable.', '') AS diagnosis
    FROM {_risk_scores_sql(as_of)} LEFT JOIN markets USING (market_id) WHERE {predicate}"""


RECENT_ACTIVITY = _activity_summary_sql(f"{CUTOFF} - 7")

RECENT_FAILED_PAYMENTS = _failed_payments_sql(f"{CUTOFF} - 30")

RISK_FLAGS = f"""
SELECT customer_id, subscription_id, tenure_days, mean AS avg_minutes, days_listened AS active_days,
       failures AS failed_payments, low_activity, failed_payment, expiring, dormant
FROM {_risk_scores_sql()}
"""

AT_RISK_CUSTOMERS = report("mean", "risk_score > 0")

RISK_REPORT_SAVED = report("short_mean", "risk_score > 0")

RISK_REPORT_MARKET = report("short_mean", "market_id = 5")

RISK_REPORT_TUNED = f"""
SELECT customer_id, tenure_days, short_mean AS avg_minutes, failures AS failed_payments, risk_score
FROM {_risk_scores_sql(thresholds=(45, 14, 60, 30, 90))} WHERE plan_id = 2 AND risk_score > 0
"""

# Omits `run_ts` and `report_id`, which depend on write time and row order.
RISK_HISTORY_SCORES = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, {as_of} AS as_of, customer_id, risk_score FROM {_risk_scores_sql(as_of)} WHERE risk_score > 0"
    for run_no, as_of in enumerate([_MONTH_BEFORE, CUTOFF, CUTOFF], 1)
)

RISK_HISTORY_READ = """
SELECT report_id, CAST(dense_rank() OVER (ORDER BY run_ts, as_of) AS INTEGER) AS run_no, * EXCLUDE (report_id)
FROM risk_history
"""

_LATEST_RUN_SCORES_CTES = """
cutoffs AS (
    SELECT as_of, max(run_ts) AS run_ts, lag(as_of) OVER days AS previous_as_of, lead(as_of) OVER days AS next_as_of
    FROM risk_history GROUP BY as_of WINDOW days AS (ORDER BY as_of)
),
counted AS (
    FROM risk_history JOIN cutoffs USING (as_of, run_ts)
    QUALIFY report_id = max(report_id) OVER (PARTITION BY as_of, customer_id)
)"""

RISK_HISTORY_CHANGES = f"""
WITH {_LATEST_RUN_SCORES_CTES}, compared AS (
    SELECT customer_id, l.previous_as_of, l.as_of,
           max(risk_score) FILTER (c.as_of = l.previous_as_of) AS score_before,
           max(risk_score) FILTER (c.as_of = l.as_of) AS score_after
    FROM counted c JOIN cutoffs l ON l.next_as_of IS NULL AND c.as_of IN (l.as_of, l.previous_as_of) GROUP BY ALL
)
SELECT *, CASE
    WHEN score_before >= 1 AND score_after > score_before THEN 'worse'
    WHEN score_after >= 1 AND score_after < score_before THEN 'better'
    WHEN score_after >= 1 AND coalesce(score_before, 0) < 1 THEN 'new'
    WHEN score_before >= 1 AND coalesce(score_after, 0) < 1 THEN if(EXISTS (
        FROM subscriptions s
        WHERE s.customer_id = c.customer_id AND status = 'active' AND coalesce(end_date >= c.as_of, true)
    ), 'recovered', 'left') END AS change
FROM compared c WHERE greatest(score_before, 0) <> greatest(score_after, 0)
"""

RISK_EPISODES = f"""
WITH RECURSIVE {_LATEST_RUN_SCORES_CTES}, at_risk AS (FROM counted WHERE risk_score >= 1), followed AS (
    SELECT customer_id, as_of AS first_as_of, as_of, next_as_of, 1 AS cutoffs, risk_score AS peak_score
    FROM at_risk r WHERE NOT EXISTS (FROM at_risk p WHERE p.customer_id = r.customer_id AND p.as_of = r.previous_as_of)
    UNION ALL
    SELECT r.customer_id, first_as_of, r.as_of, r.next_as_of, f.cutoffs + 1, greatest(peak_score, r.risk_score)
    FROM followed f JOIN at_risk r ON r.customer_id = f.customer_id AND r.as_of = f.next_as_of
)
SELECT customer_id, first_as_of, as_of AS last_as_of, f.cutoffs, peak_score, CASE
    WHEN next_as_of IS NULL THEN 'open'
    WHEN EXISTS (FROM subscriptions s WHERE s.customer_id = f.customer_id AND {covers_date("s", "next_as_of")}) THEN 'stayed'
    ELSE 'lapsed' END AS outcome
FROM followed f QUALIFY as_of = max(as_of) OVER (PARTITION BY customer_id, first_as_of)
"""

RISK_SUMMARY = f"""
SELECT country, risk_tier, count(*) AS customers, avg(r.avg_minutes) AS avg_minutes,
       CAST(sum(r.failed_payments) AS BIGINT) AS failed_payments
FROM ({RISK_REPORT_SAVED}) r WHERE risk_score >= 2 AND country IS NOT NULL GROUP BY country, risk_tier
"""

REVENUE_AT_RISK = f"""
WITH {terms_with_mrr()}
SELECT t.market_id, risk_score, count(*) AS customers, {total("t.mrr")} AS mrr
FROM {_risk_scores_sql()} JOIN terms_with_mrr t USING (subscription_id) GROUP BY t.market_id, risk_score
"""

RISK_SCORE_TRANSITIONS = f"""
SELECT b.risk_score AS score_before, a.risk_score AS score_after, count(*) AS customers
FROM {_risk_scores_sql(_MONTH_BEFORE, point_in_time=True)} b FULL JOIN {_risk_scores_sql(point_in_time=True)} a USING (customer_id)
GROUP BY ALL
"""

RISK_RULE_BACKTEST = f"""
WITH outcomes AS (
    SELECT risk_score, unnest([1, 2, 3, 4]) AS min_score,
           NOT EXISTS (FROM subscriptions s WHERE s.customer_id = r.customer_id AND {covers_date("s", "DATE '2026-06-17'")})
               AS churned
    FROM {_risk_scores_sql(_MONTH_BEFORE, point_in_time=True)} r
)
SELECT min_score,
       count(*) FILTER (risk_score >= min_score AND churned) AS tp,
       count(*) FILTER (risk_score >= min_score AND NOT churned) AS fp,
       count(*) FILTER (risk_score < min_score AND churned) AS fn,
       count(*) FILTER (risk_score < min_score AND NOT churned) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       coalesce((tp + tn) / nullif(count(risk_score), 0), 0) AS accuracy
FROM (VALUES (1), (2), (3), (4)) thresholds (min_score) LEFT JOIN outcomes USING (min_score) GROUP BY min_score
"""
