"""SQL implementations of the session and listening activity reports."""

from ritornello.queries.shared_sql import (
    CUTOFF,
    CONCURRENT_SESSIONS_CTES,
    rounded_ratio,
)
from ritornello.queries.terms_sql import SUBSCRIPTION_DAYS

_SESSION_LIMITS = "(SELECT subscription_id, max_sessions FROM subscriptions JOIN service_plans USING (plan_id))"

DEVICE_SHARE = f"""
SELECT device, count(*) AS sessions, {rounded_ratio("100 * count(*)", "(SELECT count(*) FROM sessions)", 2, 5)} AS share
FROM sessions GROUP BY device
"""

ACTIVE_SESSIONS = f"""
SELECT customer_id, subscription_id, count(*) AS active_sessions, min(started_at) AS oldest_start, max_sessions,
       count(*) > max_sessions AS over_limit
FROM sessions LEFT JOIN {_SESSION_LIMITS} USING (subscription_id)
WHERE is_active GROUP BY customer_id, subscription_id, max_sessions
"""

CONCURRENT_SESSION_PEAKS = f"""
WITH {CONCURRENT_SESSIONS_CTES}
SELECT subscription_id, count(*) AS sessions, max(running) AS peak_sessions,
       first(started_at ORDER BY running DESC, started_at) AS peak_at, max_sessions,
       max(running) > max_sessions AS over_limit
FROM running_sessions LEFT JOIN {_SESSION_LIMITS} USING (subscription_id) GROUP BY subscription_id, max_sessions
"""

SESSION_DAILY_MINUTES = """
WITH pieces AS (
    SELECT customer_id, CAST(day AS DATE) AS session_date, greatest(started_at, day) AS begins,
           least(ended_at, day + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *, unnest(range(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS day
        FROM sessions WHERE ended_at > started_at
    )
),
stretches AS (
    SELECT customer_id, session_date, step, sum(step) OVER in_time AS running,
           epoch_us(lead(moment) OVER in_time) - epoch_us(moment) AS micros
    FROM (SELECT customer_id, session_date, unnest([begins, ends]) AS moment, unnest([1, -1]) AS step FROM pieces)
    WINDOW in_time AS (PARTITION BY customer_id, session_date ORDER BY moment)
)
SELECT customer_id, session_date, count(*) FILTER (step = 1) AS sessions,
       CAST(sum(micros) FILTER (running > 0) // 60000000 AS INTEGER) AS session_minutes, reported_minutes
FROM stretches LEFT JOIN (
    SELECT customer_id, activity_date AS session_date, CAST(sum(minutes) AS BIGINT) AS reported_minutes
    FROM activity GROUP BY ALL
) USING (customer_id, session_date)
GROUP BY ALL
"""

SESSION_ENTITLEMENT_AUDIT = """
WITH played AS (SELECT *, CAST(started_at AS DATE) AS day FROM sessions)
SELECT p.session_id, p.customer_id, p.subscription_id,
       if(n.customer_id <> p.customer_id, 'wrong_customer', 'outside_term') AS problem,
       last(own.subscription_id ORDER BY own.start_date, own.subscription_id) AS covering_subscription_id
FROM played p JOIN subscriptions n USING (subscription_id)
LEFT JOIN subscriptions own
  ON own.customer_id = p.customer_id AND day BETWEEN own.start_date AND coalesce(own.end_date, DATE '9999-12-31')
WHERE n.customer_id <> p.customer_id OR day < n.start_date OR day > n.end_date
GROUP BY ALL
"""

SHARED_ADDRESS_GROUPS = """
WITH RECURSIVE residents AS (
    FROM (SELECT DISTINCT ip_address, customer_id FROM sessions WHERE ip_address <> '')
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10
),
reachable AS (
    SELECT DISTINCT customer_id, customer_id AS other_id FROM sessions
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN residents a ON a.customer_id = r.other_id JOIN residents b USING (ip_address)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""

HEAVY_SESSION_SOURCES = """
SELECT kind, source, count(*) AS sessions
FROM (
    SELECT 'customer' AS kind, CAST(customer_id AS VARCHAR) AS source FROM sessions
    UNION ALL SELECT 'address', ip_address FROM sessions WHERE ip_address <> ''
)
GROUP BY kind, source HAVING 1000 * count(*) >= (SELECT count(*) FROM sessions)
"""

DAILY_ENGAGEMENT = f"""
WITH subscribed AS (
    SELECT DISTINCT market_id, covered_date AS report_date, customer_id
    FROM ({SUBSCRIPTION_DAYS}) JOIN customers USING (customer_id)
),
days AS (SELECT market_id, {CUTOFF} - CAST(unnest(range(180)) AS INTEGER) AS report_date FROM markets)
SELECT market_id, report_date, count(DISTINCT s.customer_id) AS subscribers, count(DISTINCT a.customer_id) AS listeners,
       CAST(coalesce(sum(a.minutes), 0) AS BIGINT) AS minutes
FROM days LEFT JOIN subscribed s USING (market_id, report_date)
LEFT JOIN activity a ON a.customer_id = s.customer_id AND a.activity_date = report_date AND a.minutes > 0
GROUP BY market_id, report_date
"""

LISTENING_TREND = """
SELECT d.customer_id, d.activity_date,
       avg(minutes) FILTER (a.activity_date >= d.activity_date - 7) AS recent_avg,
       avg(minutes) FILTER (a.activity_date <= d.activity_date - 8) AS earlier_avg,
       coalesce(recent_avg < 30 AND earlier_avg >= 30, false) AS turned_low
FROM (SELECT DISTINCT customer_id, activity_date FROM activity) d
JOIN activity a ON a.customer_id = d.customer_id AND a.activity_date BETWEEN d.activity_date - 15 AND d.activity_date
GROUP BY d.customer_id, d.activity_date
"""
