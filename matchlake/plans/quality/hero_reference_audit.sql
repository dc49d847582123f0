-- An anti join in each direction.
WITH listed AS (
    SELECT DISTINCT match_id, unnest(team) AS id FROM sides
)
SELECT id::BIGINT AS hero_id, 'unknown' AS problem, count(*) AS matches,
       min(match_id) AS first_match_id, max(match_id) AS last_match_id
FROM listed ANTI JOIN heroes USING (id) WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT id, 'unplayed', 0, NULL, NULL FROM heroes ANTI JOIN listed USING (id)
