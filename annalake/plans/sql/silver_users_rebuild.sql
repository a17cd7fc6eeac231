SELECT
    surrogate_key, _id, firstname, lastname, email, phone, birthday, gender, street, city, zipcode, country,
    latitude, longitude, website, image, change_type, is_deleted, sort_keys, sort_key_1, sort_key_2,
    valid_from, valid_to, is_current
FROM user_versions
