WITH parts AS (
    SELECT member_id, checkin_date AS activity_date, 1 AS c, 0 AS v, 0 AS p, CAST(0 AS DECIMAL(16, 2)) AS s
    FROM silver_checkins
    UNION ALL
    SELECT member_id, facility_usage_date, 0, 1, 0, 0 FROM silver_facility_usage
    UNION ALL
    SELECT member_id, retail_date, 0, 0, 1, price FROM silver_retail
)
SELECT member_id, activity_date, CAST(sum(c) AS BIGINT) AS checkins, CAST(sum(v) AS BIGINT) AS facility_visits,
       CAST(sum(p) AS BIGINT) AS purchases, CAST(sum(s) AS DECIMAL(16, 2)) AS spend
FROM parts GROUP BY 1, 2
