SELECT
    uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata,
    CASE WHEN erased THEN CAST(json_object('_id', _id) AS VARCHAR) ELSE payload END AS payload,
    CASE WHEN NOT erased THEN update_description END AS update_description,
    CASE WHEN NOT erased THEN raw_json END AS raw_json,
    erased
FROM (
    SELECT *, (object = 'users' AND _id IN (SELECT _id FROM last_changes WHERE is_deleted)) IS TRUE AS erased
    FROM changes
)
