-- A run is an island of consecutive usable responses with the same values.
WITH usable AS (
    SELECT page_id, row_number() OVER (ORDER BY page_id) AS page_no, lead(fetched_at) OVER (ORDER BY page_id) AS next_fetch
    FROM (SELECT DISTINCT page_id, fetched_at FROM hero_listings)
), islands AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY id, name, localized_name, primary_attr, attack_type ORDER BY page_no) AS island
    FROM hero_listings JOIN usable USING (page_id)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(page_no))::INTEGER AS version,
       name, localized_name, primary_attr, attack_type,
       first(fetched_at ORDER BY page_no) AT TIME ZONE 'UTC' AS valid_from,
       last(next_fetch ORDER BY page_no) AT TIME ZONE 'UTC' AS valid_to
FROM islands GROUP BY id, name, localized_name, primary_attr, attack_type, island
