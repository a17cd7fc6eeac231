SELECT object, _id, version_no, uuid, payload, is_deleted, valid_from, valid_to, is_current
FROM versions
WHERE object IS NOT NULL AND _id IS NOT NULL
