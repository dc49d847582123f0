-- Each match's first delivery, and its first with an outcome.
WITH followed AS (
    SELECT match_id, first(seen_at ORDER BY delivery_id) AT TIME ZONE 'UTC' AS opened_at,
           first(seen_at ORDER BY delivery_id) FILTER (radiant_win IS NOT NULL) AT TIME ZONE 'UTC' AS settled_at,
           first(radiant_win ORDER BY delivery_id) FILTER (radiant_win IS NOT NULL) AS radiant_win
    FROM deliveries GROUP BY match_id HAVING first(radiant_win ORDER BY delivery_id) IS NULL
)
SELECT *,
       CASE WHEN settled_at <= opened_at + INTERVAL 24 HOURS THEN 'on_time' WHEN settled_at IS NOT NULL THEN 'late'
            WHEN (SELECT max(seen_at) AT TIME ZONE 'UTC' FROM match_feed) > opened_at + INTERVAL 24 HOURS THEN 'overdue'
            ELSE 'waiting' END AS status
FROM followed
