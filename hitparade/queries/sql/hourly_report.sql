SELECT * EXCLUDE (hour_ts) FROM hourly_file_ranks
WHERE hour_ts = TIMESTAMP '2020-01-21 11:00:00' AND domain_rank <= 25
