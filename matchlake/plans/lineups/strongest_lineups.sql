-- Trios of which each two are a reported pair, then every two trios that meet in the middle hero and are fully linked.
WITH links AS (
    SELECT id1, id2, round(synergy * 1000) AS synergy, round(hero1_win_rate * 1000) AS rate1,
           round(hero2_win_rate * 1000) AS rate2
    FROM scoped_synergy WHERE scope = 'all'
), trios AS (
    SELECT ab.id1 AS a, ab.id2 AS b, bc.id2 AS c, ab.rate1 AS first_rate,
           ab.synergy + bc.synergy + ac.synergy + ab.rate2 + bc.rate2 AS points
    FROM links ab JOIN links bc ON bc.id1 = ab.id2 JOIN links ac ON ac.id1 = ab.id1 AND ac.id2 = bc.id2
), best AS (
    SELECT concat_ws(',', low.a, low.b, low.c, high.b, high.c) AS lineup,
           (low.first_rate + low.points + high.points + p.synergy + q.synergy + r.synergy + s.synergy) / 1000 AS score
    FROM trios low JOIN trios high ON high.a = low.c
    JOIN links p ON p.id1 = low.a AND p.id2 = high.b
    JOIN links q ON q.id1 = low.a AND q.id2 = high.c
    JOIN links r ON r.id1 = low.b AND r.id2 = high.b
    JOIN links s ON s.id1 = low.b AND s.id2 = high.c
    ORDER BY score DESC, lineup LIMIT 100
)
SELECT (row_number() OVER (ORDER BY score DESC, lineup))::INTEGER AS place, lineup, score FROM best
