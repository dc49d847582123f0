-- A match is archived if it started over four weeks before the dated match with the highest id.
WITH dated AS (
    SELECT match_id, start_time::BIGINT AS start_time FROM public_matches WHERE start_time > 0
), results AS (
    SELECT *, match_id IN (
        SELECT match_id FROM dated WHERE start_time < (SELECT arg_max(start_time, match_id) FROM dated) - 28 * 86400
    ) AS archived
    FROM (SELECT match_id, id1, id2, won FROM pair_plays UNION ALL SELECT match_id, hero_id, hero_id, won FROM plays)
)
SELECT id1, id2, count(*) FILTER (archived) AS archived_total, count(*) FILTER (archived AND won) AS archived_wins,
       count(*) FILTER (NOT archived) AS live_total, count(*) FILTER (NOT archived AND won) AS live_wins
FROM results GROUP BY id1, id2
