-- Count both the old and the merged matches from scratch.
WITH versions AS (
    SELECT *, false AS merged FROM public_matches UNION ALL SELECT *, true FROM merged_matches
), members AS (
    SELECT merged, match_id, id, list_contains(radiant_team, id) AS on_radiant, list_contains(dire_team, id) AS on_dire,
           (on_radiant AND radiant_win) OR (on_dire AND NOT radiant_win) AS won
    FROM versions JOIN heroes ON list_contains(list_concat(radiant_team, dire_team), id)
)
SELECT a.id AS id1, b.id AS id2,
       count(*) FILTER (NOT merged) AS total_before, count(*) FILTER (NOT merged AND a.won) AS wins_before,
       count(*) FILTER (merged) AS total, count(*) FILTER (merged AND a.won) AS wins
FROM members a JOIN members b USING (merged, match_id)
WHERE a.id < b.id AND ((a.on_radiant AND b.on_radiant) OR (a.on_dire AND b.on_dire))
GROUP BY ALL
