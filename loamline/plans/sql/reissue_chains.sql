-- Families grown downwards from the first issues; a cycle is never reached.
WITH RECURSIVE family AS (
    SELECT delivery_id, delivery_id AS root_id, 0 AS depth, received_at FROM deliveries d
    WHERE NOT EXISTS (SELECT 1 FROM deliveries WHERE delivery_id = d.replaces_id)
    UNION ALL
    SELECT d.delivery_id, root_id, depth + 1, d.received_at
    FROM family f JOIN deliveries d ON d.replaces_id = f.delivery_id
)
SELECT delivery_id, root_id, depth, family_size, current_id
FROM deliveries LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size,
        first_value(delivery_id) OVER (
            PARTITION BY root_id ORDER BY received_at DESC, delivery_id DESC) AS current_id
    FROM family
) USING (delivery_id)
