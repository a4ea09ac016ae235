SELECT * FROM silver_cancellations
