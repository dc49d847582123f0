-- Each day joins the seven that end with it.
WITH days AS (
    SELECT hero_id, match_day, count(*) AS total, count(*) FILTER (won) AS wins FROM plays WHERE start_time > 0 GROUP BY ALL
), sizes AS (
    SELECT DATE '1970-01-01' + start_time // 86400 AS match_day, count(*) AS size FROM public_matches WHERE start_time > 0 GROUP BY ALL
)
SELECT d.*, sum(w.total)::BIGINT AS total_7d, sum(w.wins)::BIGINT AS wins_7d, wins_7d * 100e0 / total_7d AS win_pct_7d,
       total_7d * 100e0 / (SELECT sum(size) FROM sizes s WHERE d.match_day - s.match_day BETWEEN 0 AND 6) AS pick_pct_7d
FROM days d JOIN days w ON w.hero_id = d.hero_id AND d.match_day - w.match_day BETWEEN 0 AND 6
GROUP BY d.hero_id, d.match_day, d.total, d.wins
