-- Compare each start time with the one before.
SELECT lag(start_time) OVER in_order::BIGINT AS gap_start, start_time::BIGINT AS gap_end, gap_end - gap_start AS gap_seconds,
       lag(highest) OVER in_order AS last_match_id, lowest AS next_match_id
FROM (SELECT start_time, min(match_id) AS lowest, max(match_id) AS highest FROM public_matches WHERE start_time > 0 GROUP BY ALL)
WINDOW in_order AS (ORDER BY start_time)
QUALIFY gap_seconds > 3600
