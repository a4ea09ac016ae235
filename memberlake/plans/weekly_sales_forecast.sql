WITH in_range AS (
    SELECT product_name, CAST(date_trunc('week', retail_date) AS DATE) AS week_start, price
    FROM silver_retail WHERE retail_date BETWEEN DATE '2025-03-23' AND DATE '2025-06-30'
),
weekly AS (SELECT product_name, week_start, CAST(sum(price) AS DOUBLE) AS revenue FROM in_range GROUP BY 1, 2),
grid AS (
    SELECT p.product_name, CAST(w.week_start AS DATE) AS week_start
    FROM (SELECT DISTINCT product_name FROM in_range) p,
         (SELECT unnest(generate_series(DATE '2025-03-17', DATE '2025-06-30', INTERVAL 7 DAY)) AS week_start) w
),
series AS (
    SELECT g.product_name, CAST((g.week_start - DATE '2025-03-17') / 7 AS DOUBLE) AS week,
           coalesce(w.revenue, 0.0) AS revenue
    FROM grid g LEFT JOIN weekly w ON g.product_name = w.product_name AND g.week_start = w.week_start
),
fit AS (
    SELECT product_name, regr_slope(revenue, week) AS b, regr_intercept(revenue, week) AS a FROM series GROUP BY 1
)
SELECT product_name, CAST(DATE '2025-03-17' + 7 * h.w AS DATE) AS week_start, CAST(a + b * h.w AS DOUBLE) AS forecast_revenue
FROM fit, (SELECT unnest([16, 17, 18, 19]) AS w) h
