-- A bracket's size counts all its matches, whoever played them.
WITH bracketed AS (
    SELECT match_id, bracket, count(*) OVER (PARTITION BY bracket) AS size
    FROM (SELECT *, if(avg_rank_tier >= 10 AND avg_rank_tier < 90, floor(avg_rank_tier / 10), 0)::INTEGER AS bracket
          FROM public_matches)
)
SELECT hero_id, bracket, count(*) FILTER (won) AS wins, count(*) AS total,
       round(wins * 100e0 / total * 100e0) / 100 AS win_rate, total * 100e0 / size AS pick_rate
FROM plays JOIN bracketed USING (match_id) GROUP BY hero_id, bracket, size
