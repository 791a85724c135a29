SELECT DISTINCT form_id, pos, field_type,
       CASE WHEN field_type IN ('submit', 'reset', 'checkbox', 'radio') THEN field_value
            WHEN field_type = 'select' THEN choices[1]
            WHEN field_type IN ('text', 'textarea') THEN coalesce(nullif(default_value, ''), placeholder, '')
            ELSE coalesce(default_value, '') END AS new_value,
       if(field_type IN ('checkbox', 'radio'), default_value, checked) AS new_checked,
       coalesce(field_type IN ('text', 'textarea'), false) AND coalesce(default_value, '') = '' AS shows_placeholder
FROM form_fields
WHERE form_event = 'reset'
