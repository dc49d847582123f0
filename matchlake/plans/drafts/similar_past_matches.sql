-- Compare every incoming match with every stored one that has two radiant and two dire heroes in common
-- with it, or six on one side, which any eight shared picks include.
WITH versions AS (
    SELECT match_id, radiant_team, dire_team, true AS incoming FROM last_deliveries ANTI JOIN public_matches USING (match_id)
    UNION ALL
    SELECT match_id, radiant_team, dire_team, false FROM public_matches
), picks AS (
    SELECT match_id, incoming, list_sort(list_distinct(coalesce(radiant_team, []))) AS r,
           list_sort(list_distinct(coalesce(dire_team, []))) AS d
    FROM versions
), keyed AS (
    SELECT picks.*, hash(r1, r2, d1, d2) AS common
    FROM picks, unnest(r) a(r1), unnest(r) b(r2), unnest(d) c(d1), unnest(d) e(d2) WHERE r1 < r2 AND d1 < d2
    UNION ALL
    SELECT *, 0 FROM picks WHERE greatest(len(r), len(d)) >= 6
), compared AS (
    SELECT DISTINCT new.match_id, old.match_id AS past_match_id,
           (len(list_intersect(new.r, old.r)) + len(list_intersect(new.d, old.d)))::INTEGER AS shared_picks,
           greatest(len(new.r) + len(new.d), len(old.r) + len(old.d)) > 10 AS overlong
    FROM keyed new JOIN keyed old USING (common) WHERE new.incoming AND NOT old.incoming
)
SELECT match_id, past_match_id, shared_picks FROM compared WHERE shared_picks >= 8
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY overlong, past_match_id DESC) <= 3
