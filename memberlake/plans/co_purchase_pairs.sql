WITH baskets AS (SELECT DISTINCT member_id, retail_date, product_name FROM silver_retail),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT member_id, retail_date FROM baskets))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM baskets a JOIN baskets b
  ON a.member_id = b.member_id AND a.retail_date = b.retail_date AND a.product_name < b.product_name
GROUP BY 1, 2
