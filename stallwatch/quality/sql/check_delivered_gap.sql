SELECT order_rows AS staged_rows, delivered_rows, delivered_gap AS gap FROM validate_staging
