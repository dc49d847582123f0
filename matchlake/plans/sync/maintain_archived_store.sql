-- A match ends in the archive if it was old before the merge, or is old after it.
WITH dated AS (
    SELECT 'before' AS moment, match_id, start_time::BIGINT AS start_time FROM public_matches WHERE start_time > 0
    UNION ALL
    SELECT 'after', match_id, start_time FROM merged_matches WHERE start_time > 0
), old AS (
    SELECT match_id FROM dated QUALIFY start_time < arg_max(start_time, match_id) OVER (PARTITION BY moment) - 28 * 86400
), members AS (
    SELECT match_id, on_radiant, id, list_contains(winners, id) IS TRUE AS won
    FROM (SELECT match_id, on_radiant, unnest(if(on_radiant, radiant_team, dire_team)) AS id,
                 CASE WHEN radiant_win THEN radiant_team WHEN NOT radiant_win THEN dire_team END AS winners
          FROM merged_matches, (VALUES (true), (false)) sides(on_radiant))
    SEMI JOIN heroes USING (id)
), results AS (
    SELECT DISTINCT match_id, a.id::BIGINT AS id1, b.id::BIGINT AS id2, a.won, match_id IN (FROM old) AS archived
    FROM members a JOIN members b USING (match_id, on_radiant) WHERE a.id < b.id
)
SELECT id1, id2, count(*) AS total, count(*) FILTER (won) AS wins,
       count(*) FILTER (archived) AS archived_total, count(*) FILTER (archived AND won) AS archived_wins
FROM results GROUP BY id1, id2
