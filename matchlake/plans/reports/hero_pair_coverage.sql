-- Every two listed heroes, whether or not they ever met.
WITH met AS (
    SELECT id1, id2, count(*) FILTER (teammates) AS as_teammates, count(*) FILTER (opponents) AS as_opponents, count(*) AS at_all
    FROM meetings GROUP BY ALL
), played AS (
    SELECT id, coalesce(total, 0) AS total FROM heroes LEFT JOIN hero_rates ON hero_id = id
)
SELECT a.id AS id1, b.id AS id2, coalesce(as_teammates, 0) AS together, coalesce(as_opponents, 0) AS opposed,
       a.total + b.total - coalesce(at_all, 0) AS with_either, greatest(10001 - together, 0) AS shortfall
FROM played a JOIN played b ON a.id < b.id LEFT JOIN met ON met.id1 = a.id AND met.id2 = b.id
