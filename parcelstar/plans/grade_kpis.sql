WITH per AS (
    SELECT carrier_id, (100.0::DOUBLE * (count(*) FILTER (WHERE is_late = 0)) / nullif((count(*)), 0)) AS on_time_rate_pct, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct,
        avg(lead_time_days) AS avg_lead_time, 100.0::DOUBLE * (sum(shipping_cost_ratio::DECIMAL(18, 4))::DOUBLE / count(shipping_cost_ratio)) AS cost_ratio_pct,
        avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late
    FROM fact_orders GROUP BY carrier_id)
SELECT carrier_id, 'on_time_rate_pct' AS kpi, on_time_rate_pct AS value, CASE WHEN on_time_rate_pct IS NULL THEN NULL WHEN on_time_rate_pct < 75 THEN 'poor' WHEN on_time_rate_pct < 85 THEN 'acceptable' WHEN on_time_rate_pct <= 92 THEN 'good' ELSE 'excellent' END AS grade FROM per
UNION ALL SELECT carrier_id, 'late_rate_pct', late_rate_pct, CASE WHEN late_rate_pct IS NULL THEN NULL WHEN late_rate_pct > 25 THEN 'poor' WHEN late_rate_pct > 15 THEN 'acceptable' WHEN late_rate_pct >= 5 THEN 'good' ELSE 'excellent' END FROM per
UNION ALL SELECT carrier_id, 'avg_lead_time', avg_lead_time, CASE WHEN avg_lead_time IS NULL THEN NULL WHEN avg_lead_time > 15 THEN 'poor' WHEN avg_lead_time > 10 THEN 'acceptable' WHEN avg_lead_time >= 5 THEN 'good' ELSE 'excellent' END FROM per
UNION ALL SELECT carrier_id, 'cost_ratio_pct', cost_ratio_pct, CASE WHEN cost_ratio_pct IS NULL THEN NULL WHEN cost_ratio_pct > 12 THEN 'poor' WHEN cost_ratio_pct > 8 THEN 'acceptable' WHEN cost_ratio_pct >= 5 THEN 'good' ELSE 'excellent' END FROM per
UNION ALL SELECT carrier_id, 'avg_delay_when_late', avg_delay_when_late, CASE WHEN avg_delay_when_late IS NULL THEN NULL WHEN avg_delay_when_late > 10 THEN 'poor' WHEN avg_delay_when_late > 5 THEN 'acceptable' WHEN avg_delay_when_late >= 2 THEN 'good' ELSE 'excellent' END FROM per
