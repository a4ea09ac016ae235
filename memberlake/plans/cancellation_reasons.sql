SELECT reason, count(*) AS cancellations, count(*) / (SELECT count(*) FROM silver_cancellations) AS share
FROM silver_cancellations GROUP BY reason
