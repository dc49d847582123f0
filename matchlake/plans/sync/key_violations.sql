-- Each key of the raw feed under each reason that applies to it.
WITH keys AS (
    SELECT match_id, count(*) AS row_count, min(delivery_id) AS first_delivery_id FROM match_feed GROUP BY match_id
)
SELECT match_id, 'null_key' AS reason, row_count, first_delivery_id FROM keys WHERE match_id IS NULL
UNION ALL
SELECT match_id, 'repeated_in_batch', row_count, first_delivery_id FROM keys WHERE match_id IS NOT NULL AND row_count > 1
UNION ALL
SELECT match_id, 'already_stored', row_count, first_delivery_id FROM keys SEMI JOIN public_matches USING (match_id)
