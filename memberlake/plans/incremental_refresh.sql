WITH loaded AS (
    SELECT table_name, partition_date FROM processed_loads
    UNION
    SELECT table_name, partition_date FROM load_markers WHERE layer = 'bronze' AND success
),
days AS (
    SELECT checkin_date AS activity_date, count(*) AS checkins, count(DISTINCT member_id) AS active_members, 0 AS visits, 0 AS sales, 0 AS revenue
    FROM silver_checkins JOIN loaded ON table_name = 'checkins' AND partition_date = checkin_date GROUP BY 1
    UNION ALL
    SELECT facility_usage_date, 0, 0, count(*), 0, 0
    FROM silver_facility_usage JOIN loaded ON table_name = 'facility_usage' AND partition_date = facility_usage_date GROUP BY 1
    UNION ALL
    SELECT retail_date, 0, 0, 0, count(*), sum(price)
    FROM silver_retail JOIN loaded ON table_name = 'retail' AND partition_date = retail_date GROUP BY 1
)
SELECT activity_date, CAST(sum(checkins) AS BIGINT) AS checkins, CAST(sum(active_members) AS BIGINT) AS active_members,
       CAST(sum(visits) AS BIGINT) AS facility_visits, CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS DECIMAL(16, 2)) AS revenue
FROM days GROUP BY activity_date
