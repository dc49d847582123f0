-- All eligible matches above the first cursor.
SELECT * REPLACE (to_json(radiant_team)::TEXT AS radiant_team, to_json(dire_team)::TEXT AS dire_team)
FROM public_matches WHERE lobby_type = 7 AND game_mode = 22 AND match_id > 0
