SELECT 'order_status' AS attribute, order_status AS value, count(*)::BIGINT AS order_count,
    (100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0)) AS share_pct FROM fact_orders GROUP BY order_status
UNION ALL
SELECT 'priority_level', priority_level, count(*)::BIGINT, (100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0)) FROM fact_orders GROUP BY priority_level
ORDER BY attribute, order_count DESC, value
