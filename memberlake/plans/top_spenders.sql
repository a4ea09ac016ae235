WITH spend AS (SELECT member_id, CAST(sum(price) AS DECIMAL(16, 2)) AS member_revenue FROM silver_retail GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY member_revenue DESC, member_id ASC) AS INTEGER) AS position,
       member_id, member_revenue
FROM spend ORDER BY member_revenue DESC, member_id ASC LIMIT 100
