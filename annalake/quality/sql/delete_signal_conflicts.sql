SELECT
    change_type,
    is_deleted,
    CASE
        WHEN change_type IS NULL OR is_deleted IS NULL THEN 'unknown'
        WHEN is_deleted AND change_type = 'DELETE' OR NOT is_deleted AND change_type <> 'DELETE' THEN 'agree'
        ELSE 'conflict'
    END AS verdict,
    count(*) AS events,
    count(DISTINCT _id) AS users,
    count(*) FILTER (is_last) AS last_events
FROM (SELECT *, log_no = max(log_no) OVER (PARTITION BY _id) AS is_last FROM first_deliveries)
GROUP BY change_type, is_deleted
