-- The stored matches, and the eligible last versions above the cursor.
SELECT * REPLACE (to_json(radiant_team)::TEXT AS radiant_team, to_json(dire_team)::TEXT AS dire_team)
FROM (SELECT *, false AS appended FROM public_matches
      UNION ALL
      SELECT * EXCLUDE (delivery_id, poll_id, seen_at, eligible, fields), true FROM last_deliveries
      WHERE eligible AND match_id > (FROM stored_cursor))
