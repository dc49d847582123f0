-- Each side joins the other side of its match.
SELECT own.lineup, count(*) AS teams, count(*) FILTER (own.won) AS wins, round(wins * 100e0 / teams * 100e0) / 100 AS win_rate,
       count(DISTINCT other.lineup) AS opponents, max(match_id) AS last_match_id
FROM sides own JOIN sides other USING (match_id)
WHERE own.side <> other.side AND own.lineup IS NOT NULL
GROUP BY own.lineup HAVING count(*) >= 2
