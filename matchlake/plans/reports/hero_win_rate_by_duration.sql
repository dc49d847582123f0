-- The cuts are read from the sorted list of all durations.
WITH cuts AS (
    SELECT list_transform([1, 2, 3], lambda k: sorted[(k * len(sorted) + 3) // 4]) AS cuts
    FROM (SELECT list(duration ORDER BY duration) AS sorted FROM public_matches WHERE duration > 0)
), rates AS (
    SELECT hero_id, 1 + len(list_filter(cuts, lambda cut: cut < duration)) AS quartile, count(*) AS total,
           round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
    FROM plays, cuts WHERE duration > 0 GROUP BY ALL
)
SELECT hero_id, sum(total)::BIGINT AS matches,
       max(rate) FILTER (quartile = 1) AS rate_q1, max(rate) FILTER (quartile = 2) AS rate_q2,
       max(rate) FILTER (quartile = 3) AS rate_q3, max(rate) FILTER (quartile = 4) AS rate_q4
FROM rates GROUP BY hero_id
