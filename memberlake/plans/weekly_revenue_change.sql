WITH in_range AS (
    SELECT product_name, CAST(date_trunc('week', retail_date) AS DATE) AS week_start, price
    FROM silver_retail WHERE retail_date BETWEEN DATE '2025-03-17' AND DATE '2025-06-30'
),
weekly AS (SELECT product_name, week_start, sum(price) AS revenue FROM in_range GROUP BY 1, 2),
grid AS (
    SELECT p.product_name, CAST(w.week_start AS DATE) AS week_start
    FROM (SELECT DISTINCT product_name FROM in_range) p,
         (SELECT unnest(generate_series(DATE '2025-03-17', DATE '2025-06-30', INTERVAL 7 DAY)) AS week_start) w
),
series AS (
    SELECT g.product_name, g.week_start, CAST(coalesce(w.revenue, 0) AS DECIMAL(16, 2)) AS revenue
    FROM grid g LEFT JOIN weekly w ON g.product_name = w.product_name AND g.week_start = w.week_start
),
with_prev AS (
    SELECT *, lag(revenue) OVER (PARTITION BY product_name ORDER BY week_start) AS prev_revenue FROM series
)
SELECT product_name, week_start, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(17, 2)) AS change,
       CAST(revenue - prev_revenue AS DOUBLE) / CAST(NULLIF(prev_revenue, 0) AS DOUBLE) AS pct_change
FROM with_prev
