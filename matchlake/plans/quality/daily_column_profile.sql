-- One cell per match and column, summed up by day.
WITH cells AS (
    SELECT CASE WHEN start_time > 0 THEN DATE '1970-01-01' + start_time // 86400 END AS match_day,
           unnest(['match_id'] || (FROM value_columns)) AS column_name,
           unnest([match_id, radiant_win::DOUBLE, start_time, duration, lobby_type, game_mode, avg_rank_tier,
                   num_rank_tier, len(radiant_team), len(dire_team)]) AS cell
    FROM public_matches
)
SELECT match_day, column_name, count(*) AS matches, count(*) FILTER (cell IS NULL) AS missing,
       missing * 100e0 / matches AS missing_pct, min(cell) AS lowest, avg(cell) AS mean, max(cell) AS highest
FROM cells GROUP BY match_day, column_name
