-- A failed page lies between the largest eligible id of the good pages before it and the first page that passes that id.
WITH good AS (
    SELECT page_id, max(match_id) AS highest FROM page_candidates GROUP BY page_id
), failed AS (
    SELECT page_id, greatest(0, (SELECT max(highest) FROM good WHERE good.page_id < p.page_id)) AS after_match_id
    FROM page_verdicts p WHERE verdict NOT IN ('ok', 'empty')
)
SELECT after_match_id, (SELECT min_by(highest, page_id) FROM good WHERE highest > after_match_id) AS through_match_id,
       count(*) AS failed_pages, min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM failed GROUP BY after_match_id
