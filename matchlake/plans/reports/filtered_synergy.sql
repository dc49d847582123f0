-- Synergy over the eligible high-rank matches.
SELECT * EXCLUDE (scope) FROM scoped_synergy WHERE scope = 'high rank'
