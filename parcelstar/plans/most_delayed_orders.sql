SELECT order_id, order_date, expected_delivery_date, actual_delivery_date, delay_days, region, country,
    priority_level, order_value
FROM fact_orders WHERE is_late = 1 ORDER BY delay_days DESC, order_id LIMIT 20
