-- The current farms with their filled measures and scores.
SELECT * FROM scored_records WHERE kind = 'current'
