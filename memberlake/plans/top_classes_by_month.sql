WITH counts AS (
    SELECT CAST(year(checkin_date) AS INTEGER) AS year, CAST(month(checkin_date) AS INTEGER) AS month,
           class_name, count(*) AS checkin_count
    FROM silver_checkins GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY checkin_count DESC) AS INTEGER) AS class_rank
    FROM counts
)
SELECT * FROM ranked WHERE class_rank <= 3
