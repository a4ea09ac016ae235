SELECT CAST("timestamp" AS DATE) AS purchase_date, CAST(sum(price) AS DECIMAL(16, 2)) AS daily_revenue
FROM silver_retail GROUP BY 1
