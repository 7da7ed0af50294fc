SELECT unknown_products FROM validate_staging
