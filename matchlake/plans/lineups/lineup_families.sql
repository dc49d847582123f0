-- Walk down from the lineups that are their own parents.
WITH RECURSIVE parents AS (
    SELECT lineup, first(neighbour ORDER BY teams DESC, neighbour) AS parent
    FROM (SELECT lineup, neighbour, teams FROM neighbouring UNION ALL SELECT lineup, lineup, teams FROM lineups)
    GROUP BY lineup
), descent AS (
    SELECT lineup, lineup AS family, 0 AS swaps FROM parents WHERE parent = lineup
    UNION ALL
    SELECT p.lineup, family, swaps + 1 FROM descent d JOIN parents p ON p.parent = d.lineup AND p.parent <> p.lineup
)
SELECT lineup, teams, family, swaps, count(*) OVER (PARTITION BY family) AS family_lineups,
       sum(teams) OVER (PARTITION BY family)::BIGINT AS family_teams
FROM descent JOIN lineups USING (lineup)
