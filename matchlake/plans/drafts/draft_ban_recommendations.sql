-- Score every free hero as the enemy's next pick, in whole thousandths.
WITH matchups AS (
    SELECT id1, id2, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM meetings WHERE opponents GROUP BY id1, id2
    HAVING count(*) > least(10000, (SELECT count(*) FROM public_matches) / 500)
), effects AS (
    SELECT 'enemy' AS side, unnest([id1, id2]) AS hero_id, unnest([id2, id1]) AS picked, round(synergy * 1000) AS points
    FROM scoped_synergy WHERE scope = 'all'
    UNION ALL
    SELECT 'ally', id1, id2, round((m.rate - (a.rate + 100 - b.rate) / 2) * 1000)
    FROM matchups m JOIN hero_rates a ON a.hero_id = id1 JOIN hero_rates b ON b.hero_id = id2
), bonuses AS (
    SELECT draft_id, hero_id, sum(points) AS bonus
    FROM (SELECT draft_id, 'ally' AS side, unnest(ally_team) AS picked FROM drafts
          UNION
          SELECT draft_id, 'enemy', unnest(enemy_team) FROM drafts)
    JOIN effects USING (side, picked) GROUP BY ALL
), scores AS (
    SELECT draft_id, hero_id, (round(rate * 1000) + coalesce(bonus, 0)) / 1000 AS score
    FROM drafts JOIN hero_rates ON list_contains(list_concat(ally_team, enemy_team), hero_id) IS NOT TRUE
    LEFT JOIN bonuses USING (draft_id, hero_id)
)
SELECT draft_id, row_number() OVER (PARTITION BY draft_id ORDER BY score DESC, hero_id)::INTEGER AS place, hero_id, score
FROM scores QUALIFY place <= 3
