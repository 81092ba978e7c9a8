WITH recs AS (
    SELECT record_no, any_value(order_id) AS order_id, any_value(order_date) AS order_date, count(*)::BIGINT AS copies
    FROM order_headers GROUP BY record_no),
firsts AS (SELECT order_id, min(record_no) AS first_no FROM recs WHERE order_id IS NOT NULL GROUP BY order_id),
labelled AS (
    SELECT r.record_no, r.order_id, r.copies,
        CASE WHEN r.order_id IS NULL THEN 'missing_order_id'
             WHEN r.record_no > f.first_no THEN 'superseded'
             WHEN CASE WHEN regexp_full_match(r.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r.order_date, '%Y-%m-%d')::DATE END IS NULL THEN 'bad_order_date'
             WHEN r.copies > 1 THEN 'repeated_copy' END AS reason
    FROM recs r LEFT JOIN firsts f ON r.order_id = f.order_id)
SELECT record_no, order_id, reason, copies FROM labelled WHERE reason IS NOT NULL ORDER BY record_no
