-- Stored ids and profile urls.
SELECT pid, url FROM players
