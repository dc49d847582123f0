-- Each poll's candidates above its cursor.
SELECT * EXCLUDE (delivery_id, poll_id, seen_at, eligible, fields, cursor_before)
         REPLACE (to_json(radiant_team)::TEXT AS radiant_team, to_json(dire_team)::TEXT AS dire_team), poll_id
FROM poll_candidates JOIN poll_cursors USING (poll_id) WHERE match_id > cursor_before
