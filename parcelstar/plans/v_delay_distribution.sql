SELECT CASE WHEN delay_days <= 0 THEN 'On Time' WHEN delay_days <= 3 THEN '1-3 days late'
             WHEN delay_days <= 7 THEN '4-7 days late' WHEN delay_days <= 14 THEN '8-14 days late'
             ELSE '>14 days late' END AS delay_bucket, count(*)::BIGINT AS order_count,
    round_even(((100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0))) * 100.0, 0) / 100.0 AS pct_of_late_orders
FROM fact_orders WHERE is_late = 1 GROUP BY 1 ORDER BY min(delay_days)
