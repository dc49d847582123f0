-- A sliding window over each hero's matches.
WITH forms AS (
    SELECT match_id, on_radiant, on_dire,
           coalesce(avg(won::INTEGER * 100) OVER (PARTITION BY hero_id ORDER BY match_id
                                                  ROWS BETWEEN 500 PRECEDING AND 1 PRECEDING), 50) AS form
    FROM plays
)
SELECT match_id, avg(form) FILTER (on_radiant) AS radiant_form, avg(form) FILTER (on_dire) AS dire_form, radiant_win
FROM public_matches LEFT JOIN forms USING (match_id) GROUP BY ALL
