SELECT form_id, pos, if(shows_placeholder, coalesce(placeholder, ''), field_value) AS shown_value, shows_placeholder
FROM (
    SELECT DISTINCT *,
           (field_type IN ('text', 'textarea')
            AND (field_value IS NULL OR field_value = '' OR field_value = placeholder)) IS true AS shows_placeholder
    FROM form_fields WHERE form_event = 'load'
)
