-- Each poll's candidates, split at its cursor.
SELECT poll_id, (SELECT count(DISTINCT delivery_id) FROM match_feed f WHERE f.poll_id = p.poll_id) AS deliveries,
       cursor_before,
       count(*) FILTER (match_id > cursor_before) AS loaded,
       count(*) FILTER (match_id <= cursor_before) AS skipped,
       greatest(cursor_before, max(match_id)) AS cursor_after
FROM poll_cursors p LEFT JOIN poll_candidates USING (poll_id)
GROUP BY p.poll_id, cursor_before
