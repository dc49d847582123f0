-- The manifest, computed from the table before it is rewritten.
SELECT if(start_time > 0, DATE '1970-01-01' + start_time // 86400, NULL) AS match_day, count(*) AS matches,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id, count(*) FILTER (radiant_win) AS radiant_wins,
       sum(coalesce(len(radiant_team), 0) + coalesce(len(dire_team), 0))::BIGINT AS team_elements
FROM public_matches GROUP BY ALL
