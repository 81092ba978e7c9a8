WITH spine AS (SELECT unnest(generate_series((SELECT min(order_year * 12 + order_month - 1) FROM fact_orders),
                                            (SELECT max(order_year * 12 + order_month - 1) FROM fact_orders))) AS m),
permonth AS (SELECT order_year * 12 + order_month - 1 AS m, count(*)::BIGINT AS n, sum(is_late)::BIGINT AS late,
                    sum(order_value::DECIMAL(18, 4)) AS rev FROM fact_orders GROUP BY 1),
s AS (SELECT spine.m, printf('%04d-%02d', spine.m // 12, spine.m % 12 + 1) AS year_month, spine.m // 12 AS yr,
             coalesce(n, 0)::BIGINT AS n, coalesce(late, 0)::BIGINT AS late, coalesce(rev, 0)::DECIMAL(38, 4) AS rev
      FROM spine LEFT JOIN permonth USING (m)),
p AS (SELECT s.*, coalesce((SELECT q.rev FROM s q WHERE q.m = s.m - 12), 0) AS prev FROM s)
SELECT year_month, rev::DOUBLE AS total_revenue, prev::DOUBLE AS previous_year_revenue,
    coalesce(100.0::DOUBLE * (rev - prev)::DOUBLE / nullif(prev, 0)::DOUBLE, 0.0) AS yoy_growth_pct FROM p ORDER BY year_month
