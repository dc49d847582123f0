-- A team holds a draft's picks if it has as many of them as there are.
WITH wanted AS (
    SELECT draft_id, list_unique(ally_team)::INTEGER AS picks, unnest(list_distinct(ally_team)) AS id FROM drafts
), holding AS (
    SELECT draft_id, match_id, won
    FROM wanted JOIN (SELECT match_id, side, won, unnest(list_distinct(team)) AS id FROM sides) USING (id)
    GROUP BY draft_id, picks, match_id, side, won HAVING count(*) = picks
)
SELECT draft_id, picks, count(DISTINCT match_id) AS total, count(*) FILTER (won) AS wins, max(match_id) AS last_match_id
FROM (SELECT DISTINCT draft_id, picks FROM wanted) LEFT JOIN holding USING (draft_id) GROUP BY ALL
