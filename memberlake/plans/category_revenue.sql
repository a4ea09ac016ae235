WITH keyed AS (
    SELECT regexp_replace(upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')), '[^A-Z0-9]+', '_', 'g') AS code, price
    FROM silver_retail
)
SELECT c.category, count(*) AS sales, CAST(sum(k.price) AS DECIMAL(16, 2)) AS revenue
FROM keyed k LEFT JOIN product_catalog c ON k.code = c.sku
GROUP BY c.category
