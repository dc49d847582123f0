-- Each match's last version against its stored row.
SELECT match_id,
       CASE WHEN s.fields IS NOT DISTINCT FROM d.fields THEN 'same' WHEN s.fields IS NOT NULL THEN 'changed'
            WHEN NOT eligible THEN 'ineligible' WHEN match_id > (FROM stored_cursor) THEN 'pending' ELSE 'missed' END AS status,
       CASE WHEN s.fields IS NOT NULL AND s.fields IS DISTINCT FROM d.fields
            THEN array_to_string(list_filter(names, lambda name, i: s.fields[i] IS DISTINCT FROM d.fields[i]), ',')
       END AS changed_columns,
       (SELECT count(*) FROM deliveries WHERE match_id = d.match_id) AS deliveries
FROM last_deliveries d LEFT JOIN stored_fields s USING (match_id), value_columns
