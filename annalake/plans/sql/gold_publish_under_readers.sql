WITH publications AS (
    SELECT 1 AS gold_version, TIMESTAMP '2026-02-01' AS read_before
    UNION
    SELECT 2, TIMESTAMP '9999-12-31' FROM users_cdc WHERE read_ts >= TIMESTAMP '2026-02-01'
),
published AS (
    SELECT
        gold_version, _id, log_no,
        live AND lead(source_ts) OVER (PARTITION BY gold_version, _id ORDER BY log_no) IS NULL AS is_current
    FROM publications LEFT JOIN user_rows ON read_ts < read_before
)
SELECT
    gold_version,
    unnest(['users', 'users_without_pii']) AS dataset,
    count(log_no) AS row_count,
    count(DISTINCT _id) FILTER (is_current) AS active_users
FROM published
GROUP BY gold_version
