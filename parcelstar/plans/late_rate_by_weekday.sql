SELECT (isodow(order_date) - 1)::INT AS day_of_week, any_value(strftime(order_date, '%A')) AS day_name,
    (isodow(order_date) >= 6) AS is_weekend, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
FROM fact_orders GROUP BY 1, 3 ORDER BY 1
