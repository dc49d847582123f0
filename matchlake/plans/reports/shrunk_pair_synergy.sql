-- The variance of true synergies by the method of moments, then each pair's posterior mean and deviation.
WITH counted AS (
    SELECT id1, id2, count(*) AS total, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM pair_plays GROUP BY ALL
), observed AS (
    SELECT id1, id2, c.total, c.rate - (a.rate + b.rate) / 2 AS synergy, 2500 / c.total AS noise,
           greatest(sum(c.total * (synergy * synergy - noise)) OVER () / sum(c.total) OVER (), 0) AS spread
    FROM counted c JOIN hero_rates a ON a.hero_id = id1 JOIN hero_rates b ON b.hero_id = id2
)
SELECT id1, id2, total, synergy, spread / (spread + noise) AS trust, trust * synergy AS shrunk_synergy,
       sqrt(trust * noise) AS standard_error
FROM observed
