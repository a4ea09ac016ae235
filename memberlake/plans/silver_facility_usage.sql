SELECT * FROM silver_facility_usage
