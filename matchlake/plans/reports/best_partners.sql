-- Each pair serves both its heroes.
SELECT hero_id, row_number() OVER (PARTITION BY hero_id ORDER BY synergy DESC, partner_id)::INTEGER AS place,
       partner_id, synergy, total
FROM (SELECT unnest([id1, id2]) AS hero_id, unnest([id2, id1]) AS partner_id, round(synergy * 1000)::BIGINT / 1000 AS synergy, total
      FROM scoped_synergy WHERE scope = 'all')
QUALIFY place <= 5
