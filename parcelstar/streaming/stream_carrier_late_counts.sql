WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY record_no) AS rn
        FROM order_headers WHERE order_id IS NOT NULL)
    WHERE rn = 1)
SELECT carrier_id, count(*)::BIGINT AS orders,
    count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(actual_delivery_date, '%Y-%m-%d')::DATE END > CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(expected_delivery_date, '%Y-%m-%d')::DATE END, false))::BIGINT AS late_orders
FROM firsts GROUP BY carrier_id ORDER BY carrier_id NULLS FIRST
