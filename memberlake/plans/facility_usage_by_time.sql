SELECT facility AS facility_type, dayname(facility_usage_date) AS day_of_week,
       CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS usage_count
FROM silver_facility_usage GROUP BY 1, 2, 3
