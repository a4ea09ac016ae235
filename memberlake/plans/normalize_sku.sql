WITH raw AS (SELECT sku AS raw_sku, count(*) AS row_count FROM retail GROUP BY sku),
norm AS (
    SELECT raw_sku, regexp_replace(upper(regexp_replace(raw_sku, '^\s+|\s+$', '', 'g')), '[^A-Z0-9]+', '_', 'g') AS sku,
           row_count
    FROM raw
)
SELECT n.raw_sku, n.sku, n.sku IS NOT NULL AND n.sku IN (SELECT sku FROM product_catalog) AS matched, n.row_count
FROM norm n
