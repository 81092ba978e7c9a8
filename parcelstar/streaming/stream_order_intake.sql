WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY record_no) AS rn
        FROM order_headers WHERE order_id IS NOT NULL)
    WHERE rn = 1)
SELECT order_id, record_no, extracted_at, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
    CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(expected_delivery_date, '%Y-%m-%d')::DATE END AS expected_delivery_date, CASE WHEN regexp_full_match(actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(actual_delivery_date, '%Y-%m-%d')::DATE END AS actual_delivery_date,
    carrier_id, warehouse_id, region, country, order_status, shipping_cost, order_value, priority_level
FROM firsts
