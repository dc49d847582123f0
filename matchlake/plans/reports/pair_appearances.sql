-- One row per match and two listed teammates.
SELECT match_id, id1, id2, if(won, 'Win', 'Loss') AS result FROM pair_plays
