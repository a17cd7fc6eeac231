SELECT
    stream_name,
    read_date,
    len(lags) AS events,
    lags[(50 * len(lags) + 99) // 100] AS median_lag,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag,
    lags[-1] AS max_lag,
    over_one_hour
FROM (
    SELECT
        stream_name,
        CAST(read_ts AS DATE) AS read_date,
        list_sort(list((epoch_us(read_ts) - epoch_us(source_ts)) / 1000000)) AS lags,
        count(*) FILTER (read_ts > source_ts + INTERVAL 1 HOUR) AS over_one_hour
    FROM changes
    WHERE delivery_no = 1 AND source_ts IS NOT NULL
    GROUP BY ALL
)
