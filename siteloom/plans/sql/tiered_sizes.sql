SELECT DISTINCT view_id,
       CASE WHEN width <= 480 THEN 11 WHEN width <= 736 THEN 12 WHEN width <= 1152 THEN 14
            WHEN width <= 1920 THEN 13 ELSE 18 END AS font_pt,
       CASE WHEN width <= 736 THEN 1.25 WHEN width <= 1280 THEN 1.5 ELSE 2 END::DOUBLE AS gutter_rem,
       gutter_rem * font_pt AS gutter_pt
FROM page_views
