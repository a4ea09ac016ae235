WITH hourly AS (
    SELECT facility, facility_usage_date AS usage_date, hour("timestamp") AS hr, count(*) AS n
    FROM silver_facility_usage GROUP BY 1, 2, 3
),
peak AS (
    SELECT facility, usage_date, hr,
           row_number() OVER (PARTITION BY facility, usage_date ORDER BY n DESC, hr ASC) AS rn
    FROM hourly
)
SELECT f.facility, f.facility_usage_date AS usage_date, count(*) AS visits, count(DISTINCT f.member_id) AS visitors,
       CAST(sum(f.duration_mins) AS BIGINT) AS minutes, CAST(any_value(p.hr) AS INTEGER) AS peak_hour
FROM silver_facility_usage f
JOIN peak p ON p.facility = f.facility AND p.usage_date = f.facility_usage_date AND p.rn = 1
GROUP BY 1, 2
