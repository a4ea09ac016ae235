WITH cohorts AS (
    SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, count(*) AS cohort_size
    FROM silver_members WHERE join_date IS NOT NULL GROUP BY 1
),
grid AS (
    SELECT c.cohort_month, c.cohort_size, e.months_elapsed
    FROM cohorts c, LATERAL (SELECT unnest(generate_series(0, date_diff('month', c.cohort_month, DATE '2025-06-01')))
                             AS months_elapsed) e
),
cancels AS (
    SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month,
           date_diff('month', date_trunc('month', join_date), date_trunc('month', cancellation_date)) AS months_elapsed,
           count(*) AS n
    FROM silver_cancellations WHERE cancellation_date < DATE '2025-07-01' GROUP BY 1, 2
),
series AS (
    SELECT g.cohort_month, g.months_elapsed, g.cohort_size, coalesce(c.n, 0) AS cancellations
    FROM grid g LEFT JOIN cancels c ON g.cohort_month = c.cohort_month AND g.months_elapsed = c.months_elapsed
)
SELECT cohort_month, CAST(months_elapsed AS INTEGER) AS months_elapsed, cohort_size, CAST(cancellations AS BIGINT) AS cancellations,
       CAST(sum(cancellations) OVER (PARTITION BY cohort_month ORDER BY months_elapsed) AS BIGINT) AS cumulative_cancellations,
       1 - sum(cancellations) OVER (PARTITION BY cohort_month ORDER BY months_elapsed) / cohort_size AS retained_share
FROM series
