SELECT r.purchase_id, r.product_name, r.price, c.list_price, CAST(r.price - c.list_price AS DECIMAL(7, 2)) AS difference
FROM retail r LEFT JOIN product_catalog c ON r.product_name = c.product_name
WHERE r.price IS NULL OR c.list_price IS NULL OR r.price <> c.list_price
