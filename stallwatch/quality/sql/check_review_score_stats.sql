SELECT min_score, max_score, avg_score FROM validate_seller_metrics
