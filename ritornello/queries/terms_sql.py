"""SQL implementations of the subscription term reports."""

from ritornello.queries.shared_sql import CUTOFF, FIRST_TERMS_CTE, add_months

_SCHEDULE_CTES = f"""
RECURSIVE starts AS (
    SELECT agreement_id, customer_id, plan_id, term_months, 1 AS term_no, first_start AS start_date
    FROM agreements WHERE term_months[1] > 0
    UNION ALL
    SELECT agreement_id, customer_id, plan_id, term_months, term_no + 1,
           {add_months("start_date", "term_months[term_no]")} + 1
    FROM starts WHERE term_months[term_no + 1] > 0
),
schedule AS (
    SELECT *, term_months[term_no] AS months, {add_months("start_date", "term_months[term_no]")} AS planned_end,
           term_no = max(term_no) OVER (PARTITION BY agreement_id) AS is_last
    FROM starts
)"""

RENEWAL_CHAIN = f"""
WITH {_SCHEDULE_CTES} SELECT agreement_id, term_no, months, start_date, planned_end AS end_date FROM schedule
"""

SUBSCRIPTION_TERMS_BUILD = f"""
WITH {_SCHEDULE_CTES}
SELECT agreement_id, term_no, customer_id, plan_id, start_date,
       CASE WHEN NOT (is_last AND planned_end > {CUTOFF}) THEN planned_end END AS end_date,
       CASE WHEN end_date IS NULL THEN 'active' ELSE 'cancelled' END AS status
FROM schedule WHERE start_date <= {CUTOFF}
"""

SEGMENT_SUBSCRIPTIONS = (
    "SELECT s.*, c.market_id FROM subscriptions s JOIN customers c USING (customer_id)"
)

FIRST_SUBSCRIPTION = f"""
WITH {FIRST_TERMS_CTE}
SELECT customer_id, start_date, subscription_id, plan_id, strftime(start_date, '%Y-%m') AS cohort FROM first_terms
"""

CURRENT_SUBSCRIPTION = f"""
SELECT customer_id, start_date, subscription_id, plan_id, end_date
FROM subscriptions WHERE status = 'active' AND coalesce(end_date >= {CUTOFF}, true)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) = 1
"""

LATEST_SUBSCRIPTION = f"""
SELECT customer_id, subscription_id, start_date, coalesce(end_date, {CUTOFF}) AS effective_end
FROM subscriptions SEMI JOIN customers USING (customer_id)
QUALIFY subscription_id = max(subscription_id) OVER (PARTITION BY customer_id)
"""

SUBSCRIPTION_DAYS = f"""
SELECT subscription_id, covered_date, customer_id
FROM subscriptions JOIN (SELECT {CUTOFF} - CAST(range AS INTEGER) AS covered_date FROM range(180))
  ON covered_date BETWEEN start_date AND coalesce(end_date, {CUTOFF})
"""

_COVERAGE_SPELLS_CTES = f"""
clipped AS (
    SELECT *, least(end_date, {CUTOFF}) AS last_day FROM subscriptions WHERE start_date <= least(end_date, {CUTOFF})
),
covered AS (
    SELECT DISTINCT customer_id, CAST(unnest(generate_series(start_date, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM clipped
),
runs AS (
    SELECT customer_id, min(day) AS spell_start, max(day) AS spell_end, CAST(count(*) AS INTEGER) AS covered_days
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INT) AS run FROM covered)
    GROUP BY customer_id, run
),
spells AS (
    SELECT *, CAST(row_number() OVER by_start AS INTEGER) AS spell_no,
           CAST(spell_start - lag(spell_end) OVER by_start - 1 AS INTEGER) AS gap_days
    FROM runs WINDOW by_start AS (PARTITION BY customer_id ORDER BY spell_start)
)"""

COVERAGE_SPELLS = f"""
WITH {_COVERAGE_SPELLS_CTES}
SELECT s.customer_id, spell_no, spell_start, spell_end, covered_days, count(*) AS terms, gap_days
FROM spells s JOIN clipped c ON c.customer_id = s.customer_id AND c.start_date BETWEEN spell_start AND spell_end
GROUP BY ALL
"""

SUBSCRIBER_SURVIVAL = f"""
WITH {_COVERAGE_SPELLS_CTES},
first_plans AS (
    SELECT customer_id, first(plan_id ORDER BY start_date, subscription_id) AS plan_id FROM clipped GROUP BY customer_id
),
durations AS (
    SELECT plan_id, covered_days AS duration_days,
           CAST(sum(count(*)) OVER (PARTITION BY plan_id ORDER BY covered_days DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (spell_end < {CUTOFF}) AS ended, count(*) FILTER (spell_end = {CUTOFF}) AS censored
    FROM spells JOIN first_plans USING (customer_id) WHERE spell_no = 1 GROUP BY plan_id, covered_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY duration_days) AS survival FROM durations
"""

PLAN_SWITCHES = """
SELECT from_plan_id, to_plan_id, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (next_start > end_date + 1) AS after_gap,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan_id) AS share
FROM (
    SELECT customer_id, end_date, plan_id AS from_plan_id, lead(plan_id) OVER in_order AS to_plan_id,
           lead(start_date) OVER in_order AS next_start
    FROM subscriptions WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
)
WHERE to_plan_id IS NOT NULL GROUP BY from_plan_id, to_plan_id
"""

RENEWAL_LINEAGE = """
WITH RECURSIVE terms AS (SELECT * FROM subscriptions WHERE coalesce(end_date > start_date, true)),
linked AS (
    SELECT t.subscription_id, t.customer_id, t.start_date, min(p.subscription_id) AS predecessor_id
    FROM terms t LEFT JOIN terms p ON p.customer_id = t.customer_id AND p.end_date = t.start_date - 1
    GROUP BY ALL
),
lineage AS (
    SELECT subscription_id, customer_id, predecessor_id, subscription_id AS root_id, start_date AS chain_start,
           0 AS renewal_no
    FROM linked WHERE predecessor_id IS NULL
    UNION ALL
    SELECT t.subscription_id, t.customer_id, t.predecessor_id, p.root_id, p.chain_start, p.renewal_no + 1
    FROM linked t JOIN lineage p ON p.subscription_id = t.predecessor_id
)
SELECT * FROM lineage
"""
