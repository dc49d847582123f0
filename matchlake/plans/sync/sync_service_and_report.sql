-- Synergy over the matches that a sync loads, with names in the place of ids.
SELECT a.localized_name AS hero1, b.localized_name AS hero2, s.* EXCLUDE (scope, id1, id2)
FROM scoped_synergy s JOIN heroes a ON a.id = id1 JOIN heroes b ON b.id = id2
WHERE scope = 'synced'
