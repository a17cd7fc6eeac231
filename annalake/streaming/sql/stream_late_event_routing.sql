SELECT uuid, read_ts, stream_name, source_ts, max(source_ts) OVER read_earlier AS high_mark
FROM users_cdc
WINDOW read_earlier AS (
    PARTITION BY stream_name ORDER BY epoch_us(read_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY source_ts < high_mark - INTERVAL 1 HOUR
