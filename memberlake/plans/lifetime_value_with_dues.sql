SELECT m.member_id, CAST(coalesce(d.paid, 0) AS DECIMAL(16, 2)) AS dues_paid, CAST(coalesce(r.spend, 0) AS DECIMAL(16, 2)) AS retail_spend,
       CAST(coalesce(d.paid, 0) + coalesce(r.spend, 0) AS DECIMAL(16, 2)) AS lifetime_value,
       CAST(coalesce(d.paid, 0) AS DOUBLE) / nullif(CAST(coalesce(d.paid, 0) + coalesce(r.spend, 0) AS DOUBLE), 0) AS dues_share
FROM silver_members m
LEFT JOIN (SELECT member_id, sum(collected) AS paid FROM (${paid_dues}) GROUP BY 1) d ON d.member_id = m.member_id
LEFT JOIN (SELECT member_id, sum(price) AS spend FROM silver_retail GROUP BY 1) r ON r.member_id = m.member_id
