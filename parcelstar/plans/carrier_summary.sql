SELECT c.carrier_id AS scope, c.carrier_name AS name, 'Carrier: ' || any_value(c.carrier_name) || chr(10) || 'Late Rate: ' || printf('%.1f', round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 10.0, 0) / 10.0) || '%' || chr(10) || 'Avg Lead Time: ' || printf('%.1f', round_even((avg(lead_time_days)) * 10.0, 0) / 10.0) || ' days' AS summary
FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id GROUP BY c.carrier_id, c.carrier_name
UNION ALL
SELECT 'ALL', 'All', 'Carrier: ' || 'All' || chr(10) || 'Late Rate: ' || printf('%.1f', round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 10.0, 0) / 10.0) || '%' || chr(10) || 'Avg Lead Time: ' || printf('%.1f', round_even((avg(lead_time_days)) * 10.0, 0) / 10.0) || ' days' FROM fact_orders
ORDER BY scope
