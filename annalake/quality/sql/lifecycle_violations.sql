SELECT
    uuid,
    _id,
    source_ts,
    lag(uuid) OVER in_order AS previous_uuid,
    CASE lag(change_type) OVER in_order || ' ' || change_type
        WHEN 'DELETE UPDATE' THEN 'update_after_delete'
        WHEN 'DELETE DELETE' THEN 'delete_after_delete'
        WHEN 'INSERT INSERT' THEN 'insert_while_live'
        WHEN 'UPDATE INSERT' THEN 'insert_while_live'
    END AS violation
FROM first_deliveries
WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
WINDOW in_order AS (PARTITION BY _id ORDER BY log_no)
QUALIFY violation IS NOT NULL
