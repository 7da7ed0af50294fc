SELECT median_late_rate FROM validate_seller_metrics
