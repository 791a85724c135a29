WITH winners AS (
    SELECT * FROM file_changes
    WHERE change_kind IN ('put', 'delete') AND NOT list_has_any(string_split(path, '/'), ['', '..'])
    QUALIFY row_number() OVER (PARTITION BY site_id, path ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT w.*, f.file_id
    FROM winners w LEFT JOIN site_files f USING (site_id, path)
    WHERE f.file_id IS NULL OR w.changed_at > f.modified_at
)
SELECT site_id, path, changed_at AS modified_at, size_bytes, sha256(content) AS sha256,
       if(file_id IS NULL, 'inserted', 'updated') AS outcome
FROM applied WHERE change_kind = 'put'
UNION ALL
SELECT site_id, path, modified_at, size_bytes, sha256(content), 'kept'
FROM site_files ANTI JOIN applied USING (site_id, path)
