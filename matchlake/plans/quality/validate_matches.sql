-- One query per fault.
WITH elements AS (
    SELECT match_id, side, unnest(team) AS id FROM sides
)
SELECT match_id, 'no_outcome' AS fault FROM public_matches WHERE radiant_win IS NULL
UNION SELECT match_id, 'bad_start' FROM public_matches WHERE (start_time > 0) IS NOT TRUE
UNION SELECT match_id, 'bad_duration' FROM public_matches WHERE (duration > 0) IS NOT TRUE
UNION SELECT match_id, 'team_size' FROM sides WHERE len(team) IS DISTINCT FROM 5
UNION SELECT match_id, 'null_hero' FROM elements WHERE id IS NULL
UNION SELECT match_id, 'unknown_hero' FROM elements ANTI JOIN heroes USING (id) WHERE id IS NOT NULL
UNION SELECT match_id, 'repeated_hero' FROM elements GROUP BY match_id, side, id HAVING count(id) > 1
UNION SELECT match_id, 'both_sides' FROM elements WHERE id IS NOT NULL GROUP BY match_id, id HAVING count(DISTINCT side) = 2
