WITH m AS (
    SELECT 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'order_date' AS "column", count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'expected_delivery_date' AS "column", count(*) FILTER (WHERE expected_delivery_date IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'actual_delivery_date' AS "column", count(*) FILTER (WHERE actual_delivery_date IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'carrier_id' AS "column", count(*) FILTER (WHERE carrier_id IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'warehouse_id' AS "column", count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'region' AS "column", count(*) FILTER (WHERE region IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'country' AS "column", count(*) FILTER (WHERE country IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'order_status' AS "column", count(*) FILTER (WHERE order_status IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'shipping_cost' AS "column", count(*) FILTER (WHERE shipping_cost IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'order_value' AS "column", count(*) FILTER (WHERE order_value IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'priority_level' AS "column", count(*) FILTER (WHERE priority_level IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'extracted_at' AS "column", count(*) FILTER (WHERE extracted_at IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers
UNION ALL
    SELECT 'record_no' AS "column", count(*) FILTER (WHERE record_no IS NULL)::BIGINT AS missing_count, count(*) AS n FROM order_headers)
SELECT "column", missing_count, round_even(((100.0::DOUBLE * (missing_count) / nullif((n), 0))) * 100.0, 0) / 100.0 AS missing_pct FROM m WHERE missing_count > 0
ORDER BY missing_count DESC, "column"
