SELECT _id, uuid, source_ts AS changed_at, firstname, lastname, email, phone, birthday, gender, city, country
FROM live_users
