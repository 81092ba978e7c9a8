SELECT region, priority_level, count(*)::BIGINT AS total_orders FROM fact_orders GROUP BY region, priority_level
