SELECT * EXCLUDE (view_date) FROM daily_file_ranks
WHERE view_date = DATE '2020-01-21' AND domain_rank <= 25
