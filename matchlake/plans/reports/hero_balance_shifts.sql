-- Try every day on which a hero played as the split.
WITH days AS (
    SELECT hero_id, match_day, count(*) AS total, count(*) FILTER (won) AS wins FROM plays WHERE start_time > 0 GROUP BY ALL
), splits AS (
    SELECT hero_id, s.match_day AS shift_day,
           sum(d.total) FILTER (d.match_day < s.match_day)::BIGINT AS n_before,
           sum(d.total) FILTER (d.match_day >= s.match_day)::BIGINT AS n_after,
           sum(d.wins) FILTER (d.match_day < s.match_day) * 100e0 / n_before AS pct_before,
           sum(d.wins) FILTER (d.match_day >= s.match_day) * 100e0 / n_after AS pct_after,
           abs(pct_before - pct_after) * sqrt(n_before * n_after / (n_before + n_after)) AS score
    FROM days s JOIN days d USING (hero_id) GROUP BY hero_id, s.match_day
)
SELECT * FROM splits WHERE n_before >= 100 AND n_after >= 100
QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY round(score, 9) DESC, shift_day) = 1
