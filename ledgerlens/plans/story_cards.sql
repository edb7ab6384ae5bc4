WITH e AS (
    SELECT *, coalesce(strftime(publish_date, '%B %-d, %Y'), '') AS date_text
    FROM ({{story_view}}) v
    WHERE title IS NOT NULL AND title <> ''
)
SELECT id,
       coalesce(item_section, '') AS headline,
       coalesce(item_what_happened, '') AS what_happened,
       coalesce(item_why_it_matters, '') AS why_it_matters,
       (source_url IS NOT NULL AND source_url <> '') AS has_link,
       CASE WHEN source_url IS NOT NULL AND source_url <> '' THEN source_url ELSE '#' END AS link,
       date_text,
       CASE WHEN authors IS NOT NULL AND authors <> '' AND date_text <> ''
                THEN authors || ' · ' || date_text
            WHEN authors IS NOT NULL AND authors <> '' THEN authors
            ELSE date_text END AS meta
FROM e
