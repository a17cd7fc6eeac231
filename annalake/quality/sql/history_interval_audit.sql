WITH spans AS (
    SELECT _id, log_no, valid_from, coalesce(ends_at, TIMESTAMP '9999-12-31') AS stops_at
    FROM user_versions
    WHERE valid_from IS NOT NULL
),
overlapping AS (
    SELECT DISTINCT _id
    FROM spans AS one JOIN spans AS other USING (_id)
    WHERE one.log_no < other.log_no AND greatest(one.valid_from, other.valid_from) < least(one.stops_at, other.stops_at)
)
FROM (
    SELECT
        _id,
        count(*) AS versions,
        count(*) FILTER (valid_from IS NULL) AS undated,
        count(*) FILTER (ends_at < valid_from) AS inverted,
        count(*) FILTER (ends_at = valid_from) AS zero_length,
        count(*) FILTER (ends_at IS NULL) AS open_versions,
        _id IN (FROM overlapping) AS has_overlap
    FROM user_versions
    WHERE _id IS NOT NULL
    GROUP BY _id
)
WHERE undated + inverted > 0 OR open_versions > 1 OR has_overlap
