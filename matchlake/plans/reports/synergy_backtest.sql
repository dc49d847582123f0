-- Edges are summed in whole thousandths.
WITH edges AS (
    SELECT match_id, sum(round(synergy * 1000) * (both_radiant::INTEGER - both_dire::INTEGER)) AS edge
    FROM pair_plays JOIN scoped_synergy USING (id1, id2) WHERE scope = 'older half' GROUP BY match_id
)
SELECT (floor(coalesce(edge, 0) / 10000) * 10)::INTEGER AS edge_band, count(*) AS matches,
       count(*) FILTER (radiant_win) AS radiant_wins
FROM public_matches JOIN scopes USING (match_id) LEFT JOIN edges USING (match_id)
WHERE scope = 'newer half' AND radiant_win IS NOT NULL
GROUP BY ALL
