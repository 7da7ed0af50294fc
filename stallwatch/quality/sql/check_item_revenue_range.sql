SELECT min_revenue, max_revenue FROM validate_staging
