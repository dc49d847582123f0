-- Candidates that are neither stored nor ever loaded, by their distance from the cursor at their first poll.
WITH lost AS (
    SELECT arg_min(cursor_before, poll_id) - match_id AS ids_behind
    FROM poll_candidates JOIN poll_cursors USING (poll_id) ANTI JOIN public_matches USING (match_id)
    WHERE match_id > 0 GROUP BY match_id HAVING bool_and(match_id <= cursor_before)
)
SELECT lookback, count(*) AS recovered, count(*) * 100e0 / (SELECT count(*) FROM lost) AS recovered_pct
FROM (SELECT max(ids_behind) + 1 AS lookback FROM lost GROUP BY length(bin(ids_behind)))
JOIN lost ON ids_behind < lookback GROUP BY lookback
