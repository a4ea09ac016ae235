WITH spend AS (SELECT member_id, sum(price) AS spend FROM silver_retail GROUP BY 1),
base AS (
    SELECT m.member_id, CAST(coalesce(s.spend, 0) AS DECIMAL(16, 2)) AS total_spend,
           coalesce(c.cancellation_date, DATE '2025-06-30') AS tenure_end, m.join_date
    FROM silver_members m
    LEFT JOIN spend s ON m.member_id = s.member_id
    LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
)
SELECT member_id, total_spend, tenure_end,
       CAST(CASE WHEN join_date IS NOT NULL THEN greatest(tenure_end - join_date, 1) END AS INTEGER) AS tenure_days,
       CAST(total_spend AS DOUBLE) * 30
           / CASE WHEN join_date IS NOT NULL THEN greatest(tenure_end - join_date, 1) END AS spend_per_30_days
FROM base
