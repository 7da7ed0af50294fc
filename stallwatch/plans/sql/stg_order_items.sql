SELECT *, list_sum([price, freight_value, 0])::DECIMAL(12, 2) AS total_item_revenue
FROM order_items
