WITH replacements AS (SELECT * EXCLUDE (update_seq, updated_at) FROM last_order_updates)
SELECT r.*, updated_at,
    CASE WHEN o.order_id IS NULL THEN 'inserted' WHEN r IS DISTINCT FROM o THEN 'changed'
        ELSE 'unchanged' END AS outcome
FROM replacements r JOIN last_order_updates u ON r.order_id = u.order_id
LEFT JOIN first_orders o ON r.order_id = o.order_id
UNION ALL
SELECT *, NULL, 'unchanged' FROM first_orders ANTI JOIN replacements USING (order_id)
