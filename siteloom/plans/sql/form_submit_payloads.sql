WITH controls AS (
    SELECT DISTINCT *,
           coalesce(field_type IN ('text', 'password', 'textarea'), false) AS typed_in,
           typed_in AND coalesce(ends_with(field_name, '-polyfill-field'), false) AS mirror,
           if(typed_in AND field_value = placeholder, '', coalesce(field_value, '')) AS sent_value,
           NOT mirror AND coalesce(field_name, '') <> '' AND coalesce(field_type, '') NOT IN ('submit', 'reset')
               AND (coalesce(field_type, '') NOT IN ('checkbox', 'radio') OR coalesce(checked, '') <> '') AS sent
    FROM form_fields WHERE form_event = 'submit'
)
SELECT form_id, min(ts) AS submitted_at,
       coalesce(list(field_name ORDER BY pos) FILTER (sent), []) AS field_names,
       coalesce(list(sent_value ORDER BY pos) FILTER (sent), []) AS field_values,
       (count(*) FILTER (sent AND field_value <> sent_value))::INT AS n_blanked,
       (count(*) FILTER (mirror))::INT AS n_mirrors
FROM controls
GROUP BY form_id
