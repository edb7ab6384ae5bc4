SELECT type, count(*)::BIGINT AS entity_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1)::DOUBLE AS percentage
FROM ({{entity_table}}) e
GROUP BY type
