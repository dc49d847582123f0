-- The service gives the eligible matches above the first cursor.
SELECT localized_name, count(*) FILTER (won) AS "Wins", count(*) FILTER (NOT won) AS "Losses", count(*) AS "Total",
       round("Wins" * 100e0 / "Total" * 100e0) / 100 AS "Win_Rate"
FROM plays WHERE lobby_type = 7 AND game_mode = 22 AND match_id > 0 GROUP BY localized_name
