WITH numbered AS (
    SELECT * REPLACE (try_cast(sort_key_1 AS BIGINT) AS sort_key_1, try_cast(sort_key_2 AS BIGINT) AS sort_key_2)
    FROM user_rows
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY _id, sort_key_1, sort_key_2, uuid, read_ts) AS surrogate_key FROM numbered
)
SELECT
    this.surrogate_key, this._id, this.uuid, this.sort_key_1, this.sort_key_2, this.email, this.country,
    this.is_deleted,
    this.source_ts AS valid_from,
    coalesce(strftime(successor.source_ts, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 00:00:00.000000') AS valid_to,
    this.live AND successor.source_ts IS NULL AS is_current
FROM ranked AS this
LEFT JOIN ranked AS successor
    ON successor.surrogate_key = this.surrogate_key + 1 AND successor._id IS NOT DISTINCT FROM this._id
