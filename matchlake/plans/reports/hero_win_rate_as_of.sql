-- Each match takes the last usable response fetched by its start.
WITH fetches AS (
    SELECT epoch_us(fetched_at) AS micros, max(page_id) AS page_id FROM hero_listings GROUP BY ALL
), dated AS (
    SELECT * FROM (SELECT *, start_time::BIGINT * 1000000 AS micros FROM public_matches WHERE start_time > 0)
    ASOF JOIN fetches USING (micros)
)
SELECT id AS hero_id, localized_name, primary_attr,
       count(*) FILTER (radiant_win IS NOT NULL AND list_contains(if(radiant_win, radiant_team, dire_team), id)) AS wins,
       count(*) AS total, round(wins * 100e0 / total * 100e0) / 100 AS win_rate
FROM dated JOIN hero_listings USING (page_id)
WHERE list_contains(list_concat(radiant_team, dire_team), id)
GROUP BY id, localized_name, primary_attr
