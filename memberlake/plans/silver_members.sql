SELECT * FROM silver_members
