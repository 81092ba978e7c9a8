SELECT country, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct
FROM fact_orders GROUP BY country ORDER BY country NULLS FIRST
