-- Each match by its first delivery.
WITH firsts AS (
    SELECT *, floor(epoch(seen_at))::BIGINT - start_time AS delay
    FROM deliveries QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY match_id)
)
SELECT date_trunc('hour', make_timestamp(start_time::BIGINT * 1000000)) AS hour_start, count(*) AS matches,
       count(*) FILTER (delay > 21600) AS late_matches, count(*) FILTER (radiant_win IS NULL) AS undecided,
       max(delay) AS max_delay, avg(delay) AS mean_delay
FROM firsts WHERE start_time > 0 GROUP BY ALL
