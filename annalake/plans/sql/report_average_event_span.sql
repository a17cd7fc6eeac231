SELECT round(avg(span) FILTER (events > 1), 2) AS average_time_span_in_minutes
FROM (
    SELECT count(*) AS events, floor(epoch(max(source_ts)) / 60) - floor(epoch(min(source_ts)) / 60) AS span
    FROM user_rows
    GROUP BY _id
)
