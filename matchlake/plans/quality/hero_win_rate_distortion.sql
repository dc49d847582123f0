-- A sound match is complete, fields ten different listed heroes, and is the first with its content.
WITH firsts AS (
    SELECT min(match_id) AS match_id FROM public_matches
    GROUP BY start_time, duration, radiant_win,
             list_sort(list_distinct(radiant_team)), list_sort(list_distinct(dire_team))
), marked AS (
    SELECT hero_id, won,
           radiant_win IS NOT NULL AND start_time > 0 AND duration > 0 AND len(radiant_team) = 5 AND len(dire_team) = 5
           AND count(*) OVER (PARTITION BY match_id) = 10 AND match_id IN (FROM firsts) AS sound
    FROM plays
)
SELECT hero_id, count(*) AS total, round(count(*) FILTER (won) * 100e0 / total * 100e0) / 100 AS win_rate,
       count(*) FILTER (sound) AS sound_total,
       round(count(*) FILTER (won AND sound) * 100e0 / nullif(sound_total, 0) * 100e0) / 100 AS sound_win_rate,
       win_rate - sound_win_rate AS distortion
FROM marked GROUP BY hero_id
