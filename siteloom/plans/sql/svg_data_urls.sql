SELECT file_id,
       'url("data:image/svg+xml;charset=utf8,' || array_to_string([
           CASE WHEN c = '"' THEN '''' WHEN c <> '' AND contains('%<>&#{};', c) THEN '%' || hex(ascii(c)) ELSE c END
           FOR c IN string_split(content, '')
       ], '') || '")' AS data_url
FROM site_files
WHERE ends_with(path, '.svg')
