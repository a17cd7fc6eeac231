SELECT *, count(*) OVER same_event AS copies, count(DISTINCT read_ts) OVER same_event AS deliveries
FROM users_cdc
WINDOW same_event AS (PARTITION BY uuid)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY read_ts) = 1
