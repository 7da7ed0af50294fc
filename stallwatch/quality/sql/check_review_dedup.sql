SELECT review_rows AS staged_rows, reviewed_orders AS distinct_orders, raw_review_rows AS raw_rows FROM validate_staging
