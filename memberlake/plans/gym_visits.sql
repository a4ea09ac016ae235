WITH uses AS (
    SELECT DISTINCT usage_id, member_id, facility, duration_mins, "timestamp" AS starts, "timestamp" + to_minutes(CAST(duration_mins AS BIGINT)) AS ends
    FROM silver_facility_usage
),
marked AS (
    SELECT *, coalesce(starts > max(ends) OVER (PARTITION BY member_id ORDER BY starts, usage_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       + INTERVAL 30 MINUTE, true) AS begins
    FROM uses
),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY member_id ORDER BY starts, usage_id) AS visit FROM marked)
SELECT member_id, min(starts) AS started_at, max(ends) AS ended_at, count(*) AS uses, CAST(sum(duration_mins) AS BIGINT) AS minutes_used,
       list_sort(list(DISTINCT facility)) AS facilities
FROM numbered GROUP BY member_id, visit
