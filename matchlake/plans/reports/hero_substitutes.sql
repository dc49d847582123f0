-- Cosines of sparse profiles.
WITH profiles AS (
    SELECT id1 AS hero_id, id2 AS teammate, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY id1)) AS share
    FROM meetings WHERE teammates GROUP BY id1, id2
), cosines AS (
    SELECT a.hero_id, b.hero_id AS substitute_id, sum(a.share * b.share) AS similarity
    FROM profiles a JOIN profiles b USING (teammate) WHERE a.hero_id <> b.hero_id GROUP BY ALL
)
SELECT hero_id, row_number() OVER (PARTITION BY hero_id ORDER BY round(similarity, 9) DESC, substitute_id)::INTEGER AS place,
       substitute_id, similarity
FROM cosines QUALIFY place <= 5
