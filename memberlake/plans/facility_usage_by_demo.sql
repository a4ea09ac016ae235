SELECT f.facility AS facility_type, m.gender,
       CASE WHEN m.age <= 24 THEN '<25' WHEN m.age BETWEEN 25 AND 34 THEN '25–34'
            WHEN m.age BETWEEN 35 AND 49 THEN '35–49' ELSE '50+' END AS age_group,
       count(*) AS usage_count
FROM silver_facility_usage f LEFT JOIN silver_members m ON f.member_id = m.member_id
GROUP BY 1, 2, 3
