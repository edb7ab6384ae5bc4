WITH a AS (
    SELECT * REPLACE (
        CASE WHEN item_section_type = '🛡️In Security News' THEN '🛡️ In Security News'
             ELSE item_section_type END AS item_section_type,
        coalesce(authors, '') AS authors)
    FROM stories
), b AS (
    SELECT * REPLACE (CASE WHEN ends_with(authors, ', Read Full Bio')
        THEN replace(authors, ', Read Full Bio', '') ELSE authors END AS authors) FROM a
), c AS (
    SELECT * REPLACE (CASE WHEN ends_with(authors, ', Senior Correspondent')
        THEN replace(authors, ', Senior Correspondent', '') ELSE authors END AS authors) FROM b
), d AS (
    SELECT * REPLACE (CASE WHEN ends_with(authors, ', White House Correspondent')
        THEN replace(authors, ', White House Correspondent', '') ELSE authors END AS authors) FROM c
)
SELECT * REPLACE (CASE WHEN ends_with(authors, ', Senior Reporter')
    THEN replace(authors, ', Senior Reporter', '') ELSE authors END AS authors) FROM d
