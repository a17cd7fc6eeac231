WITH
earlier AS (FROM states WHERE live AND source_ts <= TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-01-01' < state_until),
later AS (FROM states WHERE live AND source_ts <= TIMESTAMP '2026-02-01' AND TIMESTAMP '2026-02-01' < state_until)
SELECT
    _id,
    CASE WHEN earlier.live IS NULL THEN 'added' WHEN later.live IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    earlier.email AS old_email,
    later.email AS new_email,
    earlier.phone AS old_phone,
    later.phone AS new_phone,
    earlier.country AS old_country,
    later.country AS new_country
FROM earlier FULL JOIN later USING (_id)
WHERE difference <> 'changed'
    OR [old_email, old_phone, old_country] IS DISTINCT FROM [new_email, new_phone, new_country]
