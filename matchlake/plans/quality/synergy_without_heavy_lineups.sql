-- Rate the pairs a second time, without the matches of lineups that a thousandth of the teams field.
WITH heavy AS (
    SELECT match_id FROM sides WHERE ids IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY lineup) * 1000 >= count(*) OVER ()
), solo AS (
    SELECT hero_id, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM plays ANTI JOIN heavy USING (match_id) GROUP BY ALL
), duo AS (
    SELECT id1, id2, count(*) AS total, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM pair_plays ANTI JOIN heavy USING (match_id) GROUP BY ALL
)
SELECT id1, id2, s.total, synergy, coalesce(duo.total, 0) AS remaining_total,
       duo.rate - (a.rate + b.rate) / 2 AS remaining_synergy, synergy - remaining_synergy AS distortion
FROM scoped_synergy s
LEFT JOIN duo USING (id1, id2)
LEFT JOIN solo a ON a.hero_id = id1
LEFT JOIN solo b ON b.hero_id = id2
WHERE scope = 'all'
