-- Synergy over the quarter of the matches with the highest ids.
SELECT * EXCLUDE (scope) FROM scoped_synergy WHERE scope = 'newest quarter'
