-- The stream ends with all eligible matches above the first cursor.
SELECT * REPLACE (to_json(radiant_team)::TEXT AS radiant_team, to_json(dire_team)::TEXT AS dire_team)
FROM public_matches WHERE match_id IN (SELECT match_id FROM scopes WHERE scope = 'synced')
