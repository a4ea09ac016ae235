SELECT facility, date_trunc('hour', "timestamp") AS window_start, count(*) AS visits,
       CAST(sum(duration_mins) AS BIGINT) AS minutes
FROM silver_facility_usage GROUP BY 1, 2
