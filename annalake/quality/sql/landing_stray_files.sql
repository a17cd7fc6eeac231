SELECT
    file_path,
    count(*) AS lines,
    max(landed_at) AS landed_at,
    CASE
        WHEN file_path NOT LIKE 'users/%' THEN 'other_root'
        WHEN regexp_full_match(file_path, 'users/\d{4}(/\d\d){4}/[^/]*')
            AND try_strptime(substr(file_path, 7, 16), '%Y/%m/%d/%H/%M') IS NOT NULL THEN 'bad_name'
        ELSE 'bad_folder'
    END AS reason
FROM cdc_lines ANTI JOIN event_lines USING (file_path)
GROUP BY file_path
