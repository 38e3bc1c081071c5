WITH ${merged_bars}
SELECT * FROM merged
