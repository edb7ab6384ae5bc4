WITH b AS ({{build_entity_index}}),
f AS (
    SELECT 'item_what_happened' AS field FROM b WHERE in_item_what_happened
    UNION ALL SELECT 'item_section' FROM b WHERE in_item_section
    UNION ALL SELECT 'item_why_it_matters' FROM b WHERE in_item_why_it_matters
    UNION ALL SELECT 'title' FROM b WHERE in_title
    UNION ALL SELECT 'body' FROM b WHERE in_body
)
SELECT field, count(*)::BIGINT AS links,
       round(100.0 * count(*) / (SELECT count(*) FROM b), 1)::DOUBLE AS percentage
FROM f GROUP BY field
