SELECT * FROM gaps_kept
