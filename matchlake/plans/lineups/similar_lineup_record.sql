-- Sum over the explicit pairs of neighbours.
SELECT lineup, l.teams, l.wins, count(neighbour) AS neighbours,
       coalesce(sum(n.teams), 0)::BIGINT AS neighbour_teams, coalesce(sum(n.wins), 0)::BIGINT AS neighbour_wins
FROM lineups l LEFT JOIN neighbouring n USING (lineup) GROUP BY ALL
