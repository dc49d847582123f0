-- Compare each delivery with the one before it.
WITH changes AS (
    SELECT *, lag(fields) OVER (PARTITION BY match_id ORDER BY delivery_id) AS earlier
    FROM deliveries QUALIFY earlier IS DISTINCT FROM fields
)
SELECT delivery_id, match_id, seen_at AT TIME ZONE 'UTC' AS seen_at,
       row_number() OVER (PARTITION BY match_id ORDER BY delivery_id)::INTEGER AS version,
       CASE WHEN earlier IS NOT NULL
            THEN array_to_string(list_filter(names, lambda name, i: earlier[i] IS DISTINCT FROM fields[i]), ',')
       END AS changed_columns
FROM changes, value_columns
