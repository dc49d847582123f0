-- Grow each team's subsets by one id at a time, as long as they are frequent.
WITH RECURSIVE members AS (
    SELECT DISTINCT match_id, side, won, id FROM (SELECT *, unnest(team) AS id FROM sides) SEMI JOIN heroes USING (id)
), weighted AS (
    SELECT *, (SELECT count(DISTINCT (match_id, side)) FROM members) AS n, count(*) OVER (PARTITION BY id) AS own_teams FROM members
), subsets AS (
    SELECT match_id, side, won, n, [id] AS ids, own_teams / n AS expected FROM weighted
    UNION ALL
    SELECT match_id, side, s.won, s.n, ids || [id], expected * own_teams / s.n
    FROM subsets s JOIN weighted USING (match_id, side) WHERE id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, id) >= greatest(5, s.n / 2000)
)
SELECT array_to_string(ids, ',') AS hero_ids, len(ids)::INTEGER AS set_size, count(*) AS teams, count(*) FILTER (won) AS wins,
       teams / n / any_value(expected) AS lift
FROM subsets WHERE len(ids) > 1 GROUP BY ids, n
