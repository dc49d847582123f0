-- The matches in which the pair with the highest synergy shared a team.
WITH best AS (
    SELECT id1, id2 FROM scoped_synergy WHERE scope = 'all' ORDER BY synergy DESC, id1, id2 LIMIT 1
)
SELECT id1, id2, m.* REPLACE (to_json(radiant_team)::TEXT AS radiant_team, to_json(dire_team)::TEXT AS dire_team),
       if(won, 'Win', 'Loss') AS result
FROM pair_plays JOIN best USING (id1, id2) JOIN public_matches m USING (match_id)
