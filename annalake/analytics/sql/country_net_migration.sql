WITH moves AS (
    SELECT lag(country) OVER (PARTITION BY _id ORDER BY log_no) AS origin, country
    FROM user_changes
    WHERE live AND country IS NOT NULL
    QUALIFY origin <> country
),
arrivals AS (
    SELECT country, CAST(sum(n) AS BIGINT) AS arrived, first(origin ORDER BY n DESC, origin) AS top_origin
    FROM (SELECT origin, country, count(*) AS n FROM moves GROUP BY ALL)
    GROUP BY country
),
departures AS (SELECT origin AS country, count(*) AS departed FROM moves GROUP BY origin)
SELECT
    country,
    coalesce(arrived, 0) AS moves_in,
    coalesce(departed, 0) AS moves_out,
    moves_in - moves_out AS net_moves,
    top_origin
FROM arrivals FULL JOIN departures USING (country)
