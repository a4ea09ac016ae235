SELECT * FROM silver_retail_purchases
