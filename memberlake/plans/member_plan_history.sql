WITH daily AS (
    SELECT member_id, CAST("timestamp" AS DATE) AS day, min(lower(regexp_replace(plan, '^\s+|\s+$', '', 'g'))) AS plan
    FROM members WHERE member_id > 0 AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
starts AS (
    SELECT *, lag(plan) OVER (PARTITION BY member_id ORDER BY day) AS before FROM daily QUALIFY before IS DISTINCT FROM plan
)
SELECT member_id, plan, day AS valid_from, lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY member_id ORDER BY day)
