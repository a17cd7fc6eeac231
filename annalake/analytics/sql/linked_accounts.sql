WITH RECURSIVE held AS (
    SELECT _id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM user_changes
    WHERE contains(email, '@')
    UNION
    SELECT _id, regexp_replace(phone, '[^0-9]', '', 'g') FROM user_changes WHERE regexp_matches(phone, '[0-9]')
),
links AS (SELECT DISTINCT one._id, other._id AS neighbour FROM held AS one JOIN held AS other USING (contact)),
reachable AS (
    SELECT _id, _id AS reached FROM user_changes
    UNION
    SELECT reachable._id, neighbour FROM reachable JOIN links ON links._id = reached
)
SELECT _id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reachable GROUP BY _id
