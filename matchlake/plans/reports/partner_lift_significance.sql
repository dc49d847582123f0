-- The p-value integrates the normal density from 0 to |z| by Simpson's rule in 400 steps.
WITH counts AS (
    SELECT id1 AS hero_id, id2 AS partner_id, count(*) AS n_with, count(*) FILTER (won) AS wins_with,
           total - n_with AS n_without, wins - wins_with AS wins_without, wins / total AS pooled
    FROM meetings JOIN hero_rates ON hero_id = id1 WHERE teammates GROUP BY id1, id2, wins, total
), tests AS (
    SELECT * EXCLUDE (pooled),
           if(pooled IN (0, 1), 0, (wins_with / n_with - wins_without / n_without)
                                   / sqrt(pooled * (1 - pooled) * (1 / n_with + 1 / n_without))) AS z_score,
           least(abs(z_score), 8) / 400 AS step
    FROM counts WHERE n_with >= 30 AND n_without >= 30
), ranked AS (
    SELECT *, 1 - sqrt(2 / pi()) * step / 3 * list_sum(list_transform(range(401), lambda i:
                  if(i IN (0, 400), 1, 2 + 2 * (i % 2)) * exp(-pow(i * step, 2) / 2))) AS p,
           row_number() OVER (ORDER BY abs(z_score) DESC) AS position, count(*) OVER () AS tested
    FROM tests
)
SELECT * EXCLUDE (step, p, position, tested),
       position <= (SELECT coalesce(max(position), 0) FROM ranked WHERE p <= 0.05 * position / tested) AS significant
FROM ranked
