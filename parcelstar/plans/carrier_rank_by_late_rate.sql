WITH per AS (SELECT carrier_id, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct FROM fact_orders GROUP BY carrier_id)
SELECT p.carrier_id, c.carrier_name, late_rate_pct, dense_rank() OVER (ORDER BY late_rate_pct)::INT AS dense_rank,
    rank() OVER (ORDER BY late_rate_pct)::INT AS standard_rank
FROM per p LEFT JOIN dim_carrier c USING (carrier_id) ORDER BY dense_rank, carrier_id
