SELECT
    deletion.uuid,
    deletion._id,
    deletion.source_ts AS deleted_at,
    alive.uuid AS last_live_uuid,
    alive.email_domain,
    alive.age_group,
    alive.country,
    CAST(floor(epoch(deletion.source_ts) / 60) - floor(epoch(deletion.opened_at) / 60) AS BIGINT) AS account_minutes
FROM (SELECT *, min(source_ts) OVER (PARTITION BY _id) AS opened_at FROM first_deliveries) AS deletion
ASOF LEFT JOIN (FROM first_deliveries WHERE live) AS alive
    ON deletion._id = alive._id AND deletion.log_no > alive.log_no
WHERE deletion.is_deleted
