-- Count every lineup, then keep the frequent ones.
SELECT lineup, teams AS teams_estimate, sum(teams) OVER ()::BIGINT AS all_teams FROM lineups QUALIFY teams * 1000 >= all_teams
