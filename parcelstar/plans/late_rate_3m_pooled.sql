WITH spine AS (SELECT unnest(generate_series((SELECT min(order_year * 12 + order_month - 1) FROM fact_orders),
                                            (SELECT max(order_year * 12 + order_month - 1) FROM fact_orders))) AS m),
permonth AS (SELECT order_year * 12 + order_month - 1 AS m, count(*)::BIGINT AS n, sum(is_late)::BIGINT AS late,
                    sum(order_value::DECIMAL(18, 4)) AS rev FROM fact_orders GROUP BY 1),
s AS (SELECT spine.m, printf('%04d-%02d', spine.m // 12, spine.m % 12 + 1) AS year_month, spine.m // 12 AS yr,
             coalesce(n, 0)::BIGINT AS n, coalesce(late, 0)::BIGINT AS late, coalesce(rev, 0)::DECIMAL(38, 4) AS rev
      FROM spine LEFT JOIN permonth USING (m)),
p AS (SELECT year_month, sum(n) OVER w AS o3, sum(late) OVER w AS l3 FROM s WINDOW w AS (ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT year_month, o3::BIGINT AS orders_3m, l3::BIGINT AS late_3m, coalesce(100.0::DOUBLE * l3 / nullif(o3, 0), 0.0) AS late_rate_3m_pct
FROM p ORDER BY year_month
