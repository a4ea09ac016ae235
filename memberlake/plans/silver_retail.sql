SELECT * FROM silver_retail
