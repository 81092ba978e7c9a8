SELECT order_id, order_date, region, priority_level, order_value, is_late FROM fact_orders
WHERE region IN ('Europe') AND priority_level IN ('Critical') AND order_year IN (2023)
