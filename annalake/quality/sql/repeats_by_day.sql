SELECT
    original.stream_name,
    CAST(original.read_ts AS DATE) AS read_date,
    count(DISTINCT uuid) AS events,
    count(DISTINCT (uuid, any_row.read_ts)) - events AS redeliveries,
    count(*) - events - redeliveries AS replays,
    max(epoch_us(any_row.read_ts) - epoch_us(original.read_ts)) / 1000000 AS max_redelivery_seconds
FROM (FROM changes WHERE delivery_no = 1) AS original JOIN users_cdc AS any_row USING (uuid)
GROUP BY 1, 2
