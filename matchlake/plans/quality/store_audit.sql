-- A store that was just made has no faults. The kept counts cover all ids, listed or not, and each id by itself.
WITH placed AS (
    SELECT *, (start_time > 0 AND start_time < (
        SELECT arg_max(start_time, match_id)::BIGINT FROM public_matches WHERE start_time > 0
    ) - 28 * 86400) IS TRUE AS archived
    FROM public_matches
), members AS (
    SELECT match_id, side, archived, unnest(team) AS id FROM sides JOIN placed USING (match_id)
), counted AS (
    SELECT DISTINCT a.archived, a.id, b.id FROM members a JOIN members b USING (match_id, side) WHERE a.id <= b.id
)
SELECT *, 0::BIGINT AS faults
FROM (SELECT 'keys' AS subject, count(*) AS expected FROM public_matches
      UNION ALL SELECT 'archive_size', count(*) FROM placed WHERE archived
      UNION ALL SELECT 'archived_counts', count(*) FROM counted WHERE archived
      UNION ALL SELECT 'live_counts', count(*) FROM counted WHERE NOT archived
      UNION ALL SELECT unnest(['hero_match_count', 'hero_win_rate']), count(*) FROM (SELECT DISTINCT localized_name FROM plays)
      UNION ALL SELECT 'pair_synergy', count(*) FROM scoped_synergy WHERE scope = 'all')
