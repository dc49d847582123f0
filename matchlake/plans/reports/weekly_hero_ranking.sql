-- Each week joins the one before it.
WITH weeks AS (
    SELECT date_trunc('week', match_day)::DATE AS week_start, hero_id, count(*) AS total,
           round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS win_rate
    FROM plays WHERE start_time > 0 GROUP BY ALL HAVING count(*) >= 30
), placed AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY win_rate DESC)::INTEGER AS place FROM weeks
)
SELECT w.*, earlier.place AS previous_place, earlier.place - w.place AS places_gained
FROM placed w LEFT JOIN placed earlier ON earlier.hero_id = w.hero_id AND earlier.week_start = w.week_start - 7
