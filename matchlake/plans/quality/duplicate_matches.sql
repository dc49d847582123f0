-- A window over the matches with the same content.
SELECT match_id, min(match_id) OVER same AS kept_match_id, count(*) OVER same AS group_size
FROM public_matches WHERE start_time > 0
WINDOW same AS (PARTITION BY start_time, duration, radiant_win,
                             list_sort(list_distinct(coalesce(radiant_team, []))), list_sort(list_distinct(coalesce(dire_team, []))))
QUALIFY match_id <> kept_match_id
