SELECT CAST("timestamp" AS DATE) AS purchase_date, product_name,
       CAST(sum(price) AS DECIMAL(16, 2)) AS daily_product_revenue
FROM silver_retail GROUP BY 1, 2
