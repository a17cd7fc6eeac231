WITH captured AS (
    SELECT states.*, coalesce(exported_at, (SELECT min(exported_at) FROM users_export)) AS moment
    FROM states LEFT JOIN users_export USING (_id)
),
compared AS (
    SELECT
        _id,
        concat_ws(
            ',',
            CASE WHEN state.country IS DISTINCT FROM dump.address.country THEN 'country' END,
            CASE WHEN state.email IS DISTINCT FROM dump.email THEN 'email' END,
            CASE WHEN state.firstname IS DISTINCT FROM dump.firstname THEN 'firstname' END,
            CASE WHEN state.lastname IS DISTINCT FROM dump.lastname THEN 'lastname' END,
            CASE WHEN state.phone IS DISTINCT FROM dump.phone THEN 'phone' END
        ) AS unequal,
        CASE
            WHEN exported_at IS NOT NULL AND live IS NULL THEN 'not_captured'
            WHEN exported_at IS NOT NULL AND NOT live THEN 'not_live_in_capture'
            WHEN exported_at IS NULL AND live THEN 'missing_in_export'
            WHEN live AND unequal <> '' THEN 'differs'
        END AS finding
    FROM (FROM captured WHERE source_ts <= moment AND moment < state_until) AS state
    FULL JOIN users_export AS dump USING (_id)
)
SELECT _id, finding, CASE WHEN finding = 'differs' THEN unequal END AS differing_fields
FROM compared
WHERE finding IS NOT NULL
