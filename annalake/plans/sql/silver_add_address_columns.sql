SELECT
    surrogate_key, _id, valid_from, street, country,
    document ->> '$.address.streetName' AS street_name,
    document ->> '$.address.buildingNumber' AS building_number,
    document ->> '$.address.country_code' AS country_code
FROM user_versions
