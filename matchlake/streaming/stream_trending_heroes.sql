-- Each appearance falls into four windows.
WITH counts AS (
    SELECT make_timestamp((start_time // 21600 - back) * 21600 * 1000000) AS window_start, hero_id,
           count(*) AS picks, count(*) FILTER (won) AS wins
    FROM plays, range(4) AS steps(back) WHERE start_time > 0 GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY picks DESC, hero_id)::INTEGER AS place, hero_id, picks, wins
FROM counts QUALIFY place <= 5
