WITH uses AS (
    SELECT DISTINCT usage_id, facility, "timestamp" AS starts, "timestamp" + to_minutes(CAST(duration_mins AS BIGINT)) AS ends FROM silver_facility_usage
),
moments AS (
    SELECT facility, CAST(starts AS DATE) AS usage_date, starts AS moment FROM uses
    UNION
    SELECT facility, CAST(ends AS DATE), CAST(CAST(ends AS DATE) AS TIMESTAMP) FROM uses WHERE CAST(ends AS DATE) > CAST(starts AS DATE) AND ends > CAST(ends AS DATE)
),
present AS (
    SELECT m.facility, m.usage_date, m.moment, count(*) AS visits
    FROM moments m JOIN uses u ON u.facility = m.facility AND u.starts <= m.moment AND m.moment < u.ends GROUP BY 1, 2, 3
)
SELECT facility, usage_date, visits AS peak_visits, moment AS peak_at FROM present
QUALIFY row_number() OVER (PARTITION BY facility, usage_date ORDER BY visits DESC, moment) = 1
