-- The eligible last versions, counted at once.
SELECT id AS hero_id,
       count(*) FILTER (radiant_win IS NOT NULL AND list_contains(if(radiant_win, radiant_team, dire_team), id)) AS wins,
       count(*) - wins AS losses, count(*) AS total, round(wins * 100e0 / total * 100e0) / 100 AS win_rate
FROM last_deliveries JOIN heroes ON list_contains(list_concat(radiant_team, dire_team), id)
WHERE eligible GROUP BY id
