WITH per AS (SELECT region, sum(order_value::DECIMAL(18, 4))::DOUBLE AS total_revenue FROM fact_orders GROUP BY region)
SELECT region, total_revenue,
    CASE WHEN total_revenue >= 1000000 THEN printf('%.1f', round_even((total_revenue / 1000000.0) * 10.0, 0) / 10.0) || 'M €'
         WHEN total_revenue >= 1000 THEN printf('%.1f', round_even((total_revenue / 1000.0) * 10.0, 0) / 10.0) || 'K €'
         ELSE printf('%.0f', round_even(total_revenue, 0)) || ' €' END AS revenue_text
FROM per ORDER BY region NULLS FIRST
