SELECT product_name, CAST(sum(price) AS DECIMAL(16, 2)) AS product_revenue
FROM silver_retail GROUP BY 1
