WITH per AS (SELECT carrier_id, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct FROM fact_orders GROUP BY carrier_id)
SELECT p.carrier_id, c.carrier_name, late_rate_pct, CASE WHEN late_rate_pct >= 25 THEN 'CRITICAL' WHEN late_rate_pct >= 15 THEN 'WARNING' ELSE 'NORMAL' END AS status,
    CASE WHEN late_rate_pct >= 25 THEN '#C0392B' WHEN late_rate_pct >= 15 THEN '#E67E22' ELSE '#27AE60' END AS color
FROM per p LEFT JOIN dim_carrier c USING (carrier_id) ORDER BY carrier_id
