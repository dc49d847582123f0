-- For every number of eras and every last day, the cheapest split of the days so far. The best complete one wins.
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT match_day, dense_rank() OVER (ORDER BY match_day) AS day, hero_id, count(*) AS total, count(*) FILTER (won) AS wins
    FROM plays WHERE match_day IS NOT NULL GROUP BY match_day, hero_id
), days AS MATERIALIZED (
    SELECT DISTINCT day, match_day FROM daily
), spans AS MATERIALIZED (
    SELECT low, high, sum(c * ln(whole / c)) + (SELECT count(DISTINCT hero_id) FROM daily) AS cost
    FROM (SELECT a.day AS low, b.day AS high, sum(total)::DOUBLE AS c, sum(c) OVER (PARTITION BY a.day, b.day) AS whole
          FROM days a JOIN days b ON a.day <= b.day JOIN daily d ON d.day BETWEEN a.day AND b.day
          GROUP BY a.day, b.day, hero_id)
    GROUP BY low, high
), splits AS (
    SELECT 0::BIGINT AS reached, 0::DOUBLE AS cost, [0::BIGINT] AS cuts
    UNION ALL
    SELECT high, splits.cost + spans.cost, list_append(cuts, high) FROM splits JOIN spans ON low = reached + 1
    QUALIFY row_number() OVER (PARTITION BY high ORDER BY round(splits.cost + spans.cost, 7), cuts) = 1
), best AS (
    SELECT cuts FROM splits WHERE reached = (SELECT max(day) FROM days) ORDER BY round(cost, 7), len(cuts), cuts LIMIT 1
), eras AS (
    SELECT unnest(cuts[:-2]) + 1 AS low, unnest(cuts[2:]) AS high FROM best
)
SELECT a.match_day AS era_start, b.match_day AS era_end, hero_id, sum(total)::BIGINT AS total, sum(wins)::BIGINT AS wins,
       round(sum(wins) * 100e0 / sum(total) * 100e0) / 100 AS win_rate
FROM eras JOIN days a ON a.day = low JOIN days b ON b.day = high JOIN daily d ON d.day BETWEEN low AND high
GROUP BY a.match_day, b.match_day, hero_id
