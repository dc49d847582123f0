-- A cube over the three codes as text.
SELECT coalesce(lobby, 'all') AS lobby_code, coalesce(mode, 'all') AS mode_code, coalesce(tens, 'all') AS bracket,
       count(*) AS matches, count(radiant_win) AS decided, count(*) FILTER (radiant_win) AS radiant_wins,
       radiant_wins * 100e0 / nullif(decided, 0) AS radiant_pct, avg(duration) FILTER (duration > 0) AS mean_duration
FROM (SELECT *, coalesce(lobby_type::TEXT, 'unknown') AS lobby, coalesce(game_mode::TEXT, 'unknown') AS mode,
             if(avg_rank_tier >= 10 AND avg_rank_tier < 90, avg_rank_tier::TEXT, 'unknown') AS tier,
             if(tier = 'unknown', tier, tier[1]) AS tens
      FROM public_matches)
GROUP BY CUBE (lobby, mode, tens)
HAVING count(*) > 0
