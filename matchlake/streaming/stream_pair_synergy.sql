-- Synergy over all matches, counted at once.
SELECT * EXCLUDE (scope) FROM scoped_synergy WHERE scope = 'all'
