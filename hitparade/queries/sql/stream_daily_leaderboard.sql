SELECT * FROM daily_ranks WHERE domain_rank <= 25
