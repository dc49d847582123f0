-- The synergy report within each week, with that week's own threshold.
WITH weeks AS (
    SELECT match_id, date_trunc('week', DATE '1970-01-01' + start_time // 86400)::DATE AS week_start
    FROM public_matches WHERE start_time > 0
), solo AS (
    SELECT week_start, hero_id, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM plays JOIN weeks USING (match_id) GROUP BY ALL
), duo AS (
    SELECT week_start, id1, id2, count(*) AS total,
           round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM pair_plays JOIN weeks USING (match_id) GROUP BY ALL
)
SELECT duo.week_start, id1, id2, duo.rate AS pair_win_rate, a.rate AS hero1_win_rate, b.rate AS hero2_win_rate,
       (a.rate + b.rate) / 2 AS expected_win_rate, duo.rate - expected_win_rate AS synergy, total
FROM duo
JOIN solo a ON a.week_start = duo.week_start AND a.hero_id = id1
JOIN solo b ON b.week_start = duo.week_start AND b.hero_id = id2
WHERE total > least(10000, (SELECT count(*) FROM weeks WHERE week_start = duo.week_start) / 500)
