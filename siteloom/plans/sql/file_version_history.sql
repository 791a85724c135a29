WITH versions AS (
    SELECT site_id, path, modified_at AS valid_from, NULL::BIGINT AS change_id, false AS deleted, size_bytes
    FROM site_files
    UNION
    SELECT site_id, path, changed_at, change_id, change_kind = 'delete', c.size_bytes
    FROM file_changes c LEFT JOIN site_files f USING (site_id, path)
    WHERE change_kind IN ('put', 'delete') AND NOT list_has_any(string_split(path, '/'), ['', '..'])
      AND (f.file_id IS NULL OR changed_at > modified_at)
)
SELECT site_id, path, row_number() OVER history - 1 AS version_no, valid_from,
       lead(valid_from) OVER history AS valid_to, change_id, deleted, size_bytes
FROM versions
WINDOW history AS (PARTITION BY site_id, path ORDER BY valid_from, change_id)
