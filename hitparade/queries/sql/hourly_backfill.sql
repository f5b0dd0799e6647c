SELECT * FROM hourly_file_ranks WHERE domain_rank <= 25
