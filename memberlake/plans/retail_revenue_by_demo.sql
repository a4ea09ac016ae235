SELECT r.product_name, m.gender,
       CASE WHEN m.age <= 24 THEN '<25' WHEN m.age BETWEEN 25 AND 34 THEN '25–34'
            WHEN m.age BETWEEN 35 AND 49 THEN '35–49' ELSE '50+' END AS age_group,
       CAST(sum(r.price) AS DECIMAL(16, 2)) AS total_revenue
FROM silver_retail r LEFT JOIN silver_members m ON r.member_id = m.member_id
GROUP BY 1, 2, 3
