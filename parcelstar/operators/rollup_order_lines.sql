SELECT * FROM rollup_order_lines
