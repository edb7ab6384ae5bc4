WITH cfg(item_section_type) AS (
    VALUES ('⚖️ In Courts News'), ('🛡️ In Security News'), ('👊🏼 In Labor News'),
           ('📊 In Polling News'), ('🔥 In Markets News'), ('💡 In Science News'),
           ('🚨 In Alerts News'), ('🔎 In Inquiry News')
), e AS (
    SELECT * FROM ({{story_view}}) v
    WHERE title IS NOT NULL AND title <> '' AND source_name IN ('Northgate Wire')
)
SELECT cfg.item_section_type,
       (SELECT count(*) FROM e WHERE e.item_section_type = cfg.item_section_type)::BIGINT AS count,
       (SELECT count(*) FROM e WHERE e.item_section_type = cfg.item_section_type) = 0 AS disabled
FROM cfg
