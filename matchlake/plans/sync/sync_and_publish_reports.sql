-- The win-rate report over the refreshed heroes and the caught-up matches.
WITH synced AS (
    SELECT radiant_win, radiant_team, dire_team FROM public_matches
    UNION ALL
    SELECT radiant_win, radiant_team, dire_team FROM last_deliveries WHERE eligible AND match_id > (FROM stored_cursor)
), records AS (
    SELECT localized_name, count(*) AS played,
           count(*) FILTER (radiant_win IS NOT NULL AND list_contains(if(radiant_win, radiant_team, dire_team), id)) AS won
    FROM synced JOIN refreshed_heroes ON list_contains(list_concat(radiant_team, dire_team), id)
    GROUP BY ALL
)
SELECT localized_name, won AS "Wins", played - won AS "Losses", played AS "Total", round(won * 100e0 / played * 100e0) / 100 AS "Win_Rate"
FROM records
