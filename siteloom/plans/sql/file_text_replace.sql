SELECT file_id, replace(content, '../../', '/') AS new_content,
       coalesce(len(string_split(content, '../../')) - 1, 0)::INT AS n_replaced
FROM site_files
