SELECT member_id, CAST(sum(price) AS DECIMAL(16, 2)) AS member_revenue
FROM silver_retail GROUP BY 1
