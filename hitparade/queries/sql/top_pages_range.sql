SELECT * FROM hourly_ranks WHERE domain_rank <= 25
