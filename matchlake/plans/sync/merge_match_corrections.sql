-- The merged table, compared with the stored one.
SELECT m.* REPLACE (to_json(m.radiant_team)::TEXT AS radiant_team, to_json(m.dire_team)::TEXT AS dire_team),
       CASE WHEN s.fields IS NULL THEN 'inserted'
            WHEN d.fields IS NOT NULL AND d.fields IS DISTINCT FROM s.fields THEN 'updated'
            ELSE 'kept' END AS action
FROM merged_matches m LEFT JOIN stored_fields s USING (match_id) LEFT JOIN last_deliveries d USING (match_id)
