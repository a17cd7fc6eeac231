SELECT
    _id, firstname, lastname, email, phone, birthday, gender, street, city, zipcode, country,
    latitude, longitude, website, image, source_ts AS valid_from
FROM states
WHERE live AND source_ts <= TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-01-01' < state_until
