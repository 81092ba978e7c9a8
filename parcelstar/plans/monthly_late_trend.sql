WITH per AS (
    SELECT order_year_month, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, sum(order_value::DECIMAL(18, 4))::DOUBLE AS total_revenue,
        avg(lead_time_days) AS avg_lead_time, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct
    FROM fact_orders GROUP BY order_year_month)
SELECT *, avg(late_rate_pct) OVER (ORDER BY order_year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_late_pct,
    avg(late_rate_pct) OVER () AS mean_late_pct
FROM per ORDER BY order_year_month
