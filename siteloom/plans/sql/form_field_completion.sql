SELECT site_id, field_name,
       count(*) FILTER (state = 'empty') AS n_empty,
       count(*) FILTER (state = 'untouched') AS n_untouched,
       count(*) FILTER (state = 'filled') AS n_filled,
       n_filled / count(*) AS fill_rate,
       avg(length(field_value)) FILTER (state = 'filled') AS avg_chars
FROM (
    SELECT DISTINCT *,
           CASE WHEN coalesce(field_value, '') = '' THEN 'empty'
                WHEN field_value = placeholder THEN 'untouched' ELSE 'filled' END AS state
    FROM form_fields
    WHERE form_event = 'submit' AND field_type IN ('text', 'password', 'textarea')
      AND field_name <> '' AND NOT ends_with(field_name, '-polyfill-field')
)
GROUP BY site_id, field_name
