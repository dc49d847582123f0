-- Score every free hero for every draft, in whole thousandths.
WITH partners AS (
    SELECT unnest([id1, id2]) AS hero_id, unnest([id2, id1]) AS ally, round(synergy * 1000) AS points
    FROM scoped_synergy WHERE scope = 'all'
), bonuses AS (
    SELECT draft_id, hero_id, sum(points) AS bonus
    FROM (SELECT DISTINCT draft_id, unnest(ally_team) AS ally FROM drafts) JOIN partners USING (ally) GROUP BY ALL
), scores AS (
    SELECT draft_id, hero_id, (round(rate * 1000) + coalesce(bonus, 0)) / 1000 AS score
    FROM drafts JOIN hero_rates ON list_contains(list_concat(ally_team, enemy_team), hero_id) IS NOT TRUE
    LEFT JOIN bonuses USING (draft_id, hero_id)
)
SELECT draft_id, row_number() OVER (PARTITION BY draft_id ORDER BY score DESC, hero_id)::INTEGER AS place, hero_id, score
FROM scores QUALIFY place <= 3
