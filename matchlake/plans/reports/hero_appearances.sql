-- One row per match and listed hero.
SELECT match_id, hero_id, CASE WHEN on_radiant AND on_dire THEN 'both' WHEN on_radiant THEN 'radiant' ELSE 'dire' END AS side,
       if(won, 'Win', 'Loss') AS result
FROM plays
