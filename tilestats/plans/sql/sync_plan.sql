-- What a sync has to do with each file name.
-- uses: file_versions
WITH source AS (
    SELECT *, split_part(file_path, '/', 4) AS file_name FROM file_versions WHERE age = 1 AND year BETWEEN 2019 AND 2024
)
SELECT file_name,
       CASE WHEN held.file_name IS NULL THEN 'new'
            WHEN source.file_name IS NULL THEN 'local_only'
            WHEN source.size_bytes = held.size_bytes AND source.modified_at = held.modified_at THEN 'unchanged'
            ELSE 'changed' END AS action,
       file_id,
       CASE WHEN action IN ('new', 'changed') THEN source.size_bytes ELSE 0 END AS bytes_to_copy
FROM source FULL JOIN local_files held USING (file_name)
