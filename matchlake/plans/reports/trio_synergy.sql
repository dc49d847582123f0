-- A trio is a pair and a third teammate with a higher id.
WITH trios AS (
    SELECT id1, id2, hero_id AS id3, count(*) AS total, round(count(*) FILTER (p.won) * 100e0 / count(*) * 100e0) / 100 AS trio_win_rate
    FROM pair_plays p JOIN plays USING (match_id)
    WHERE hero_id > id2 AND ((both_radiant AND on_radiant) OR (both_dire AND on_dire))
    GROUP BY ALL
)
SELECT t.*, (a.rate + b.rate + c.rate) / 3 AS expected_win_rate, trio_win_rate - expected_win_rate AS synergy
FROM trios t JOIN hero_rates a ON a.hero_id = id1 JOIN hero_rates b ON b.hero_id = id2 JOIN hero_rates c ON c.hero_id = id3
WHERE t.total > least(10000, (SELECT count(*) FROM public_matches) / 2000)
