-- The Wilson score interval in its textbook form.
WITH terms AS (
    SELECT *, wins / total AS p, 1.96e0 AS z, 1 + z * z / total AS divisor,
           p + z * z / (2 * total) AS centre, z * sqrt(p * (1 - p) / total + z * z / (4 * total * total)) AS reach
    FROM hero_rates JOIN heroes ON id = hero_id
)
SELECT hero_id, localized_name, wins, total, rate AS win_rate,
       if(wins = 0, 0, 100 * (centre - reach) / divisor) AS rate_low, 100 * (centre + reach) / divisor AS rate_high
FROM terms
