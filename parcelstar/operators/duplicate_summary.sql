SELECT 'order_headers' AS table_name, 'key' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM order_headers GROUP BY order_id)
UNION ALL
SELECT 'order_headers' AS table_name, 'all' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM order_headers GROUP BY order_id, customer_id, order_date, expected_delivery_date, actual_delivery_date, carrier_id, warehouse_id, region, country, order_status, shipping_cost, order_value, priority_level, extracted_at, record_no)
UNION ALL
SELECT 'order_lines' AS table_name, 'key' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_line_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'all' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_line_id, order_id, product_id, quantity, unit_price, discount, line_total)
UNION ALL
SELECT 'customers' AS table_name, 'key' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id)
UNION ALL
SELECT 'customers' AS table_name, 'all' AS subset, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates, round_even(100.0::DOUBLE * sum(n - 1) / sum(n) * 1000.0, 0) / 1000.0 AS duplicate_pct FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id, customer_segment, industry, country, region)
