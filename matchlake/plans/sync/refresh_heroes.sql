-- The last usable response, or the stored list if there is none.
SELECT * FROM refreshed_heroes
