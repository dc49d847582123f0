-- Meetings as opponents, in both orders.
WITH met AS (
    SELECT id1 AS hero_id, id2 AS opponent_id, count(*) FILTER (won) AS wins, count(*) AS total,
           round(wins * 100e0 / total * 100e0) / 100 AS matchup_win_rate
    FROM meetings WHERE opponents GROUP BY id1, id2
)
SELECT met.*, (a.rate + 100 - b.rate) / 2 AS expected_win_rate, matchup_win_rate - expected_win_rate AS advantage
FROM met JOIN hero_rates a ON a.hero_id = met.hero_id JOIN hero_rates b ON b.hero_id = opponent_id
WHERE met.total > least(10000, (SELECT count(*) FROM public_matches) / 500)
