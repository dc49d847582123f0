-- Look up each element's own fields and the declared ones.
WITH fields AS (
    SELECT page_id, element, ['match_id'] || names AS declared_names,
           unnest(list_distinct(json_keys(element) || declared_names)) AS field
    FROM response_rows, value_columns WHERE subject = 'matches'
)
SELECT field,
       CASE coalesce(json_type(element, '/' || replace(replace(field, '~', '~0'), '/', '~1')), 'MISSING')
           WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       list_contains(declared_names, field) AS declared, count(*) AS elements, count(DISTINCT page_id) AS page_count,
       min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM fields GROUP BY ALL
