-- A lineup counts if all its five ids find a hero.
WITH mixes AS (
    SELECT won,
           string_agg(coalesce(primary_attr, '?'), ',' ORDER BY coalesce(primary_attr, '?')) AS attrs,
           string_agg(coalesce(attack_type, '?'), ',' ORDER BY coalesce(attack_type, '?')) AS attack_types
    FROM (SELECT match_id, side, won, unnest(ids) AS id FROM sides) JOIN heroes USING (id)
    GROUP BY match_id, side, won HAVING count(*) = 5
)
SELECT attrs, attack_types, count(*) AS teams, count(*) FILTER (won) AS wins, round(wins * 100e0 / teams * 100e0) / 100 AS win_rate
FROM mixes GROUP BY attrs, attack_types
