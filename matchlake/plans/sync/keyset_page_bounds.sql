-- Number the eligible matches and cut them into pages.
WITH numbered AS (
    SELECT match_id, (row_number() OVER (ORDER BY match_id) - 1) // least(100000, (count(*) OVER () + 19) // 20) + 1 AS page_no
    FROM public_matches WHERE lobby_type = 7 AND game_mode = 22 AND match_id > 0
)
SELECT page_no, lag(max(match_id), 1, 0) OVER (ORDER BY page_no) AS after_match_id,
       min(match_id) AS first_match_id, max(match_id) AS last_match_id, count(*) AS row_count
FROM numbered GROUP BY page_no
