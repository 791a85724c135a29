SELECT DISTINCT form_id, pos, form_event,
       if(if(form_event = 'load', field_value, default_value) != '', 'password', 'mirror') AS showing,
       nullif(field_name, '') || '-polyfill-field' AS mirror_name,
       CASE WHEN showing = 'mirror' THEN coalesce(placeholder, '') END AS mirror_text
FROM form_fields
WHERE field_type = 'password' AND form_event IN ('load', 'reset')
