SELECT calendar_date,
       year(calendar_date)::INTEGER AS year,
       month(calendar_date)::INTEGER AS month,
       date_trunc('month', calendar_date)::DATE AS month_start
FROM (
    SELECT unnest(generate_series(min(order_year_month), last_day(max(order_year_month)), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM int_order_facts)
