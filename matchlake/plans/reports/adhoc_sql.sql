-- How much each kind of hero is played.
SELECT primary_attr, attack_type, count(DISTINCT id) AS hero_count, count(match_id) AS appearances,
       count(DISTINCT match_id) AS matches, avg(duration) AS mean_duration
FROM heroes LEFT JOIN plays ON hero_id = id GROUP BY ALL
