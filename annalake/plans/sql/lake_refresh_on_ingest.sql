WITH runs AS (
    SELECT
        folder_minute AS logical_minute,
        count(*) AS appended,
        (SELECT count(*) FROM users_cdc WHERE object = 'users')
            + CAST(sum(count(*) FILTER (object = 'users')) OVER (ORDER BY folder_minute) AS BIGINT) AS rebuilt
    FROM landed
    WHERE folder_minute BETWEEN TIMESTAMP '2026-02-05 18:16:00' AND TIMESTAMP '2026-02-05 18:18:00'
    GROUP BY folder_minute
)
SELECT
    logical_minute,
    unnest([1, 2, 3]) AS step,
    unnest(['users_cdc', 'users', 'users_without_pii']) AS dataset,
    unnest([appended, rebuilt, rebuilt]) AS rows_inserted
FROM runs
